"""The input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.sources.files import fingerprint
from pricecast.validation import require_columns

_BAR_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double"
)
_WEIGHT_SCHEMA = "tensor string, i int, j int, value double"

SCHEMAS = {
    "price_rows": "date string, open string, high string, low string, close string",
    "price_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content string",
    "price_bars": f"bar_id bigint, {_BAR_SCHEMA}",
    "bar_updates": (
        f"update_id bigint, bar_id bigint, sent_at timestamp_ntz, deleted boolean, {_BAR_SCHEMA}"
    ),
    "open_quotes": "quote_id bigint, symbol string, quoted_at timestamp_ntz, open double",
    "index_ticks": "tick_id bigint, ts timestamp_ntz, price double",
    "model_windows": (
        "window_id bigint, series_id bigint, split string, start_idx bigint, "
        "x array<double>, y double"
    ),
    "shared_weights": _WEIGHT_SCHEMA,
    "series_weights": f"series_id bigint, {_WEIGHT_SCHEMA}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, requiring all schema columns and allowing extra ones."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, [column.split()[0] for column in SCHEMAS[name].split(",")])
    return df


def table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> list[int | None]:
    """Fingerprint an input table so that a resumed job can detect changes to it."""
    return fingerprint(spark, f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)
