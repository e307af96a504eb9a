"""Write micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.operators.skew import estimate_row_bytes
from pricecast.session import ROCKSDB_STATE_SETTINGS, default_settings
from pricecast.sources.tables import Table
from pricecast.sources.workspace import checkpoint

MIN_PARTITION_BYTES = 1 << 20


@dataclass(frozen=True)
class RunningJob:
    """A handle to started streaming queries. ``result`` reads their output so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def write_batches(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, checkpointing under ``table``'s path.

    Spark replays an unfinished batch with the same ID, and tables skip IDs they have committed.
    With a trigger ``interval`` such as "1 minute" the query keeps running; without one it
    processes the available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the whole batch once, even on a replay: Spark needs that to commit its state.
        materialized_df = checkpoint(batch_df)
        # A batch has one partition per state partition, so coalesce to avoid many small files.
        size_bytes = materialized_df.agg(F.sum(estimate_row_bytes())).first()[0] or 1
        process_batch(
            materialized_df.coalesce(math.ceil(size_bytes / MIN_PARTITION_BYTES)),
            batch_id,
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{table.path}/stream")


def add_to_totals(
    totals: Table,
    increments: DataFrame,
    batch_id: int,
    **agg_fns: Callable[[str], Column],
) -> None:
    """Merge a batch's aggregates into the running totals, upserting only the keys in the batch.

    Columns are summed unless ``agg_fns`` maps them to another aggregate function.
    """
    value_cols = [name for name in increments.columns if name not in totals.key]
    agg_exprs = [agg_fns.get(name, F.sum)(name).alias(name) for name in value_cols]
    existing_df = totals.read().join(increments, totals.key, "semi")
    totals.upsert(
        existing_df.unionByName(increments).groupBy(*totals.key).agg(*agg_exprs),
        batch_id,
    )
