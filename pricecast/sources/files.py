"""File listings and fingerprints built from metadata, without opening any file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, regexp_replace, unix_millis, xxhash64

from pricecast.sources.frames import create_small_df

# A file is considered unchanged as long as these columns are unchanged.
FILE_VERSION = ("path", "length", "modified")
# Spark's default 4 MB file open cost limits a task to 32 files, however small they are.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


def fingerprint(spark: SparkSession, path: str) -> list[int | None]:
    """Return a count and hash that detect added, removed or rewritten files at or under a path."""
    versions = _select_file_versions(_scan(spark, path))
    return list(versions.agg(count("*"), bit_xor(xxhash64(*FILE_VERSION))).first())


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List a directory recursively, returning the ``FILE_VERSION`` columns and a ``hidden`` flag.

    Spark cannot read files or directories whose names start with an underscore or a dot. They are
    still listed so that none is silently skipped, with a length and time of 0 like empty files.
    """
    files_df = _scan(spark, directory)
    # A scan returns no row for an empty file, so take the paths from its listing, inside the JVM.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    hidden = create_small_df(
        spark, zip(_list_hidden_paths(spark, directory)), "value string"
    )
    all_paths = listing.selectExpr("value", "false as hidden").union(
        hidden.selectExpr("value", "true")
    )
    # Normalize the join key: a listing reports local paths as file:///a, a scan as file:/a.
    path = regexp_replace("value", r"\A([^/]+:)///", "$1/").alias("path")
    return (
        all_paths.select(path, "hidden")
        .join(_select_file_versions(files_df), "path", "left")
        .fillna(0)
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _select_file_versions(files_df: DataFrame) -> DataFrame:
    modified = unix_millis("modificationTime")
    return files_df.select("_metadata.file_path", "length", modified).toDF(
        *FILE_VERSION
    )


def _list_hidden_paths(spark: SparkSession, directory: str) -> list[str]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    parent_glob = hadoop_path(directory)
    hidden_paths = []
    fs = parent_glob.getFileSystem(spark._jsc.hadoopConfiguration())
    while fs.globStatus(hadoop_path(parent_glob, "*")):
        matches = fs.globStatus(hadoop_path(parent_glob, "[_.]*"))
        hidden_paths += [match.getPath().toUri().toString() for match in matches]
        parent_glob = hadoop_path(parent_glob, "[!_.]*")
    return hidden_paths
