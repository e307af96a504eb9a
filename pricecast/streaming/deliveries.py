"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from pricecast.functions.prices import PRICES
from pricecast.operators.daily import (
    SPREADS,
    cast_prices,
    daily_totals,
    drop_incomplete,
    means_from_totals,
    with_spreads,
)
from pricecast.sources.price_csv import data_lines, with_headers
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.streaming.runner import RunningJob, add_to_totals, write_batches


def live_market_features(
    files: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningJob:
    """Update the ``daily`` market table as files arrive; a late file restates the dates it covers.

    Files are deduplicated by ``file_id``, so a reused name with a new ID counts as a separate
    file. Sums and counts per date are kept in ``totals``. Files without a valid header are
    recorded in ``refused``.
    """

    def compute_totals(df: DataFrame) -> DataFrame:
        return daily_totals(cast_prices(data_lines(df.select("content"))))

    def compute_features(totals_df: DataFrame) -> DataFrame:
        means = totals_df.groupBy("date").agg(
            *means_from_totals(), F.sum("n_rows").alias("n_lines")
        )
        return with_spreads(drop_incomplete(means)).select(
            "date", *PRICES, *SPREADS, "n_lines"
        )

    def get_invalid_files(df: DataFrame) -> DataFrame:
        return (
            with_headers(df).drop("lines", "positions").filter(size("bad_columns") > 0)
        )

    outputs = Outputs(files.sparkSession, out_dir)
    totals = outputs.table("totals", ["date"]).create(compute_totals(files).schema)
    daily = outputs.table("daily", ["date"]).create(
        compute_features(totals.read()).schema
    )
    rejected = outputs.table("refused").create(get_invalid_files(files).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected.append(get_invalid_files(batch_df), batch_id)
        increments = checkpoint(compute_totals(batch_df))
        add_to_totals(totals, increments, batch_id)
        daily.upsert(
            compute_features(totals.read().join(increments, "date", "semi")), batch_id
        )

    deduplicated_df = files.dropDuplicates(["file_id"])
    return RunningJob(
        [write_batches(deduplicated_df, daily, process_batch, every)], daily.read
    )
