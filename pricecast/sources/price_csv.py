"""Read price CSVs as string columns from an export, a delivery directory or a table of files."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pricecast.functions import csv_text
from pricecast.functions.arrays import optimization_barrier
from pricecast.functions.parsing import FIELDS
from pricecast.operators.skew import broadcast_if_small, task_count
from pricecast.session import default_settings
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_columns

# Up to this many requested paths are pushed down as a filter, so other files are never opened.
MAX_PRUNED_PATHS = 1_000
LARGE_FILE_BYTES = 256 << 10
PIECE_LINES = 2_000


class Deliveries(NamedTuple):
    """``files`` has the ``bad_columns`` of each file, ``lines`` the parsed lines of valid files."""

    files: DataFrame
    lines: DataFrame


def scan_price_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export with a header row, keeping every column as a string.

    All files under ``path`` must share one schema; the scan fails on a mismatched header.
    ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multi_line
    )
    require_columns(raw_df, FIELDS)
    return raw_df


def with_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``bad_columns``, field ``positions`` and ``lines``."""
    lines = col("lines")
    return (
        files.withColumn("lines", csv_text.split_lines(col("content")))
        .withColumns({"header": get(lines, 0), "lines": F.slice(lines, 2, size(lines))})
        .transform(_read_header)
        .drop("content")
    )


def data_lines(files: DataFrame, keep_all_files: bool = False) -> DataFrame:
    """Explode files with a valid header into one row per data line, with string fields.

    Each row also has its file's ``bad_columns`` and ``data_lines`` count. With ``keep_all_files``,
    a file that would otherwise produce no rows produces one with null fields.
    """

    def extract_valid_lines(df: DataFrame) -> DataFrame:
        lines = when(size("bad_columns") == 0, col("lines")).otherwise(array())
        line_count = size("lines").cast("long")
        return (
            with_headers(df)
            .withColumn("data_lines", line_count)
            .withColumn("lines", lines)
        )

    # Parsing costs far more than scanning twice, and only the large files need a shuffle.
    is_large = zeroifnull(octet_length("content")) > LARGE_FILE_BYTES
    small_files = extract_valid_lines(files.filter(~is_large))
    large_files = extract_valid_lines(files.filter(is_large))
    explode = explode_outer if keep_all_files else F.explode
    lines = small_files.unionByName(_repartition_lines(large_files)).withColumn(
        "line", explode("lines")
    )
    return _read_fields(lines.drop("lines"))


def scan_deliveries(
    spark: SparkSession,
    folder: str,
    paths: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> Deliveries:
    """Read each listed file using its own header, apply ``parse`` and checkpoint the result.

    The first scan finds each file's header, its first non-blank line. The second joins the header
    to the remaining lines and parses them once, without materializing the raw text. Spark's text
    reader splits large files across tasks and handles compression, but its setup costs more than
    reading a small CSV file, so small files are read whole.
    """
    path_sample = [path for (path,) in paths.take(MAX_PRUNED_PATHS + 1)]
    path = col("_metadata.file_path")
    path_filter = (
        path.isin(path_sample) if len(path_sample) <= MAX_PRUNED_PATHS else lit(True)
    )
    is_small = (col("_metadata.file_size") <= LARGE_FILE_BYTES) & lower(path).endswith(
        ".csv"
    )

    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    text_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        path_filter & ~is_small
    )
    non_blank_df = text_df.filter(csv_text.is_filled(col("value")))
    lines = non_blank_df.select(path, line_position, "value").toDF(
        "path", "place", "line"
    )
    headers = lines.groupBy("path").agg(
        F.min("place").alias("header_place"), min_by("line", "place").alias("header")
    )

    small_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).filter(
        path_filter & is_small
    )
    # Match the text reader, which also treats a lone carriage return as a line terminator.
    content = replace(col("content").cast("string"), lit("\r"), lit("\n"))
    small_df = small_df.select(
        path.alias("path"), posexplode(csv_text.split_lines(content))
    )
    small_df = small_df.selectExpr(
        "path", "struct(0L as file_block_start, bigint(pos) as row)", "col"
    )
    small_df = small_df.toDF(*lines.columns)
    lines = lines.union(small_df)
    headers = headers.union(small_df.filter("place.row = 0"))

    # Both scans must number lines identically, even if the executor count changes between them.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, split_settings):
        files = checkpoint(paths.join(headers, "path", "left").transform(_read_header))
        valid_files = files.filter(size("bad_columns") == 0).select(
            "path", "header_place", "positions"
        )
        data_df = lines.join(broadcast_if_small(valid_files), "path").filter(
            "place > header_place"
        )
        parsed_df = checkpoint(
            parse(_read_fields(data_df).drop("place", "header_place"))
        )
    return Deliveries(files.select("path", "bad_columns"), parsed_df)


def _repartition_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``lines`` into chunks and repartition them across tasks."""
    starts = sequence(lit(1), greatest(size("lines"), lit(1)), lit(PIECE_LINES))
    chunks = transform(starts, lambda start: F.slice("lines", start, PIECE_LINES))
    return files.withColumn("lines", F.explode(chunks)).repartition(
        task_count(files.sparkSession)
    )


def _read_header(files: DataFrame) -> DataFrame:
    header = col("header")
    return (
        files.withColumn("header", optimization_barrier(csv_text.parse_header(header)))
        .withColumn("bad_columns", csv_text.bad_columns(header))
        .withColumn("positions", csv_text.field_positions(header))
        .drop("header")
    )


def _read_fields(lines: DataFrame) -> DataFrame:
    extracted_fields = csv_text.extract_fields(col("fields"), col("positions"))
    return (
        lines.withColumn("fields", csv_text.split_fields(col("line")))
        .withColumn("fields", optimization_barrier(extracted_fields))
        .select("*", "fields.*")
        .drop("fields", "positions")
    )
