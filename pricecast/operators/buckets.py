"""Hash-bucket partitioning, so that a small batch reads only the partitions it affects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from pricecast.validation import require_positive_ints

BUCKET = "bucket"
# Sized for a few gigabytes. Aim for one bucket per few hundred megabytes of stored data.
NUM_BUCKETS = 16


@dataclass(frozen=True)
class Bucketing:
    columns: Sequence[str]
    buckets: int = NUM_BUCKETS

    def __post_init__(self):
        require_positive_ints(buckets=self.buckets)

    def marked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET, pmod(xxhash64(*self.columns), self.buckets).cast("int")
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET`` and rebalance on it so partitioned writes produce few, well-sized files."""
        return self.marked(df).hint("rebalance", BUCKET)

    def touched(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Prune ``stored`` to the buckets that the rows of ``batch`` hash to."""
        affected = self.marked(batch).select(BUCKET).distinct().collect()
        return stored.filter(col(BUCKET).isin([bucket for (bucket,) in affected])).drop(
            BUCKET
        )
