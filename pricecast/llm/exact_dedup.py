"""Exact deduplication using stateful streaming over an append-only directory of Parquet files."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pricecast.llm.locators import locator, join_row_flags, write_batches
from pricecast.llm.texts import text_or_empty
from pricecast.operators.skew import broadcast_if_small, salted_join
from pricecast.session import ROCKSDB_STATE_SETTINGS, default_settings
from pricecast.sources.workspace import checkpoint, new_scratch_path

WHITE_SPACE = "\t\n\x0b\x0c\r "
# Duplicate rows carry their full text, so the salting threshold is much lower than usual.
COPIES_PER_SALT = 128


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class ExactDuplicateIndex:
    """Incremental index of duplicate texts at ``path``, a Parquet file or append-only directory.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Each group retains the row with the most code points, breaking ties by smallest id (nulls last)
    and then by file and row position, so exactly one of several identical rows is retained. Other
    columns are ignored regardless of their names, and empty input produces no rows.

    ``ingest`` streams the files added since its last call. For each digest, the RocksDB state (no
    TTL) stores a count and the retained row's id and locator (file and row), but never the text.
    ``verdicts`` uses the locators to verify every digest match byte for byte. All progress is saved
    in ``state_dir``, so an interrupted run can resume. Ingested files must not change.
    """

    spark: SparkSession
    path: str
    state_dir: str
    bytes_per_batch: int = 1 << 40
    digest: Callable[[Column], Column] = sha256

    def ingest(self) -> ExactDuplicateIndex:
        """Hash the documents in new files and merge them into the streaming state."""
        # A file stream accepts both files and directories only if the path is a glob pattern.
        pattern = re.sub(r"(\w)/*$", r"[\1]", self.path)
        entries = self._arrivals(self._stream(self._documents, pattern))
        self._drain(
            entries.writeStream.option("path", f"{self.state_dir}/arrivals"),
            "digesting",
        )

        # With map-side aggregation, a hot digest shuffles only one row per task to its state store.
        state = _group_duplicates(
            self._stream(entries, f"{self.state_dir}/arrivals"), "digest"
        )

        def log_matches(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.filter("group_size > 1").write.mode("append").parquet(
                f"{self.state_dir}/hits"
            )

        log_matches(
            _group_duplicates(self._arrivals(self._documents).limit(0), "digest"), 0
        )
        self._drain(
            state.writeStream.outputMode("update").foreachBatch(log_matches), "counting"
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, locator`` for each ingested row."""
        template_df = self._arrivals(self._documents)
        entries = self._logged("arrivals", template_df)
        # Groups only grow, so the largest entry is the latest and replaying a batch is idempotent.
        latest = F.max(struct("group_size", "keeper")).alias("entry")
        log = self._logged("hits", _group_duplicates(template_df, "digest"))
        groups = broadcast_if_small(
            log.groupBy("digest").agg(latest).select("digest", "entry.*")
        )
        result_df = entries.join(groups, "digest", "left")

        matches = self._read_again(entries.join(groups, "digest"))
        if matches.count() != (groups.agg(F.sum("group_size")).first()[0] or 0):
            raise RuntimeError(
                f"{self.path} has lost ingested rows, or an ingest is unfinished"
            )
        collisions = checkpoint(_find_digest_collisions(matches))
        if not collisions.isEmpty():
            colliding = matches.join(collisions, "digest").select(
                "digest", "content", "row"
            )
            resolved = colliding.join(
                checkpoint(_group_duplicates(colliding, "content")), "content"
            ).drop("content")
            result_df = result_df.join(collisions, "digest", "anti").unionByName(
                resolved
            )

        retained_row = coalesce("keeper", "row")
        return result_df.select(
            "row.doc_id",
            retained_row["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (retained_row["locator"] == col("row.locator")).alias("kept"),
            "digest",
            "row.locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated ingested rows with all their columns."""
        keep_flags = self.verdicts().select("locator", "kept")
        docs = self._documents
        docs_with_locator = docs.select(locator(docs), struct("*").alias("row"))
        batches = [
            batch.select("row.*")
            for batch in join_row_flags(docs_with_locator, keep_flags)
        ]
        return batches[0] if len(batches) == 1 else write_batches(batches)

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.path).schema

    @property
    def _documents(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def _arrivals(self, docs: DataFrame) -> DataFrame:
        return _with_locator(docs).select(self._entry())

    def _entry(self) -> list[Column]:
        """Return ``digest`` and the ``row`` struct stored in state; the minimum row is retained."""
        row = struct(
            (-length(text_or_empty())).alias("shortness"),
            col("doc_id").isNull().alias("anonymous"),
            "doc_id",
            "locator",
        )
        return [self.digest(_normalized_text()).alias("digest"), row.alias("row")]

    def _read_again(self, matches: DataFrame) -> DataFrame:
        """Re-read the digest matches as ``digest, row, is_keeper, content``.

        All other texts are discarded in the scan stage.
        """
        is_keeper = col("row.locator") == col("keeper.locator")
        flags = matches.select(
            "row.locator", is_keeper.alias("is_keeper"), lit(True).alias("hit")
        )
        columns = [*self._entry(), "is_keeper", _normalized_text().alias("content")]
        batches = join_row_flags(_with_locator(self._documents), flags)
        return write_batches([batch.select(columns) for batch in batches])

    def _stream(self, template_df: DataFrame, path: str) -> DataFrame:
        # The default maxFileAge skips new files that are over a week older than the latest file.
        options = {"maxBytesPerTrigger": self.bytes_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(template_df.schema)
            .options(**options)
            .parquet(path)
        )

    def _logged(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(
            f"{self.state_dir}/{name}"
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.state_dir}/{checkpoint_name}"
        )
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            writer.trigger(availableNow=True).start().awaitTermination()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by text, following the rules of ``ExactDuplicateIndex``.

    Streaming and row locators require files, so the DataFrame is first written to shared storage.
    For documents already in files, ``ExactDuplicateIndex.kept_documents`` avoids that copy.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark)
    docs.write.parquet(f"{scratch_dir}/documents")
    return (
        ExactDuplicateIndex(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state")
        .ingest()
        .kept_documents()
    )


def _normalized_text() -> Column:
    """Return the text without whitespace. Six literal replacements are faster than one regex."""
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text.cast("binary")


def _with_locator(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", locator(docs))


def _group_duplicates(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(
        count("*").alias("group_size"), F.min("row").alias("keeper")
    )


def _find_digest_collisions(matches: DataFrame) -> DataFrame:
    """Return the digests for which any row's content differs from the retained row's."""
    retained = matches.filter("is_keeper").select(
        "digest", col("content").alias("retained")
    )
    duplicates = matches.filter("not is_keeper")
    joined = salted_join(
        duplicates, retained, ["digest"], "row", rows_per_salt=COPIES_PER_SALT
    )
    return joined.filter("content != retained").select("digest").distinct()
