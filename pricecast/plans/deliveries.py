"""Jobs that validate, ingest and incrementally apply delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    lit,
    max_by,
    size,
    struct,
    when,
)

from pricecast.functions.arrays import filter_names
from pricecast.functions.parsing import FIELDS, is_malformed
from pricecast.functions.prices import PRICES
from pricecast.operators.daily import (
    SPREADS,
    cast_prices,
    daily_totals,
    drop_incomplete,
    means_from_totals,
    with_spreads,
)
from pricecast.operators.skew import broadcast_if_small
from pricecast.session import default_settings
from pricecast.sources.catalog import read_table
from pricecast.sources.files import FILE_VERSION, SMALL_FILE_SETTINGS, list_files
from pricecast.sources.price_csv import data_lines, scan_deliveries, with_headers
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint


def price_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes strict validation, along with any errors."""
    files = read_table(spark, data_dir, "price_files").select("file_id", "content")
    has_valid_header = size("bad_columns") == 0
    malformed_price_count = F.sum(
        sum(is_malformed(price).cast("int") for price in PRICES)
    )
    status = (
        when(~has_valid_header, "bad_header")
        .when(col("malformed_prices") > 0, "malformed_price")
        .when(col("malformed_dates") > 0, "malformed_date")
        .otherwise("ok")
    )
    file_stats = (
        data_lines(files, keep_all_files=True)
        .groupBy("file_id", "bad_columns", "data_lines")
        .agg(
            when(has_valid_header, malformed_price_count).alias("malformed_prices"),
            when(has_valid_header, count_if(is_malformed("date"))).alias(
                "malformed_dates"
            ),
        )
    )
    return file_stats.select("file_id", status.alias("status"), *file_stats.columns[1:])


def ingest_price_csv(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files from ``folder`` into one table of bars, regardless of column layout.

    Appends to ``bars``, ``quarantine`` (lines with a malformed field) and ``refused``. Each file
    is either loaded exactly once or rejected with a reason: its header is invalid, Spark treats
    its name as hidden, or it was modified after its bars were loaded. A rejected file is loaded
    once it is corrected in place. Each batch first records its files in the ``files`` manifest,
    so an interrupted batch resumes with the same files on the next run.
    """
    with default_settings(spark, SMALL_FILE_SETTINGS):
        return _load_new_files(spark, folder, Outputs(spark, out_dir))


def _load_new_files(spark: SparkSession, folder: str, outputs: Outputs) -> DataFrame:
    manifest_table = outputs.table("files")
    bars_table = outputs.table("bars")
    rejected_table = outputs.table("refused")

    def process_batch(batch_id: int) -> None:
        if bars_table.has_batch(batch_id):
            return
        batch_files = (
            manifest_table.read()
            .filter(col("load") == batch_id)
            .select("path", "reason")
        )
        files, lines = scan_deliveries(
            spark, folder, batch_files.filter("reason is null")[["path"]], _parse_bars
        )
        reason = concat(lit("header must name once: "), array_join("bad_columns", ", "))
        bad_header_files = files.filter(size("bad_columns") > 0).withColumn(
            "reason", reason
        )
        rejected_files = bad_header_files.unionByName(
            batch_files.dropna(), allowMissingColumns=True
        )
        rejected_table.append(
            rejected_files.withColumn("load", lit(batch_id)), batch_id
        )
        malformed_lines = lines.filter("malformed").select(
            "path", "line", "malformed_fields"
        )
        outputs.table("quarantine").append(malformed_lines, batch_id)
        bars_table.append(lines.drop("line", "malformed_fields"), batch_id)

    new_files = list_files(spark, folder)
    reason = when(col("hidden"), "name starts with an underscore or a dot")
    if manifest_table.exists():
        process_batch(manifest_table.last_batch())
        known_files = manifest_table.read()
        loaded_files = known_files.join(
            rejected_table.read(), ["path", "load"], "anti"
        ).select("path", "load")
        new_files = new_files.join(known_files, list(FILE_VERSION), "anti").join(
            loaded_files, "path", "left"
        )
        reason = reason.when(
            col("load").isNotNull(), "rewritten after its bars were loaded"
        )
        if new_files.isEmpty():
            return bars_table.read()
    batch_id = (manifest_table.last_batch() or 0) + 1
    manifest_entries = new_files.select(
        *FILE_VERSION, reason.alias("reason"), lit(batch_id).alias("load")
    )
    manifest_table.append(manifest_entries, batch_id)
    process_batch(batch_id)
    return bars_table.read()


def daily_features_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily market table with unprocessed deliveries."""
    history = read_table(spark, data_dir, "price_rows")
    files = read_table(spark, data_dir, "price_files")
    return apply_deliveries(history, files, Outputs(spark, out_dir))


def apply_deliveries(
    history: DataFrame, files: DataFrame, outputs: Outputs
) -> DataFrame:
    """Upsert the dates affected by new files into ``daily``, initially built from ``history``.

    A file supersedes earlier files with the same name. Totals are stored per file and date, and
    each affected date is recomputed from them, because subtracting a superseded file would leave
    rounding errors. Every step is idempotent, and files are recorded in ``applied`` last.
    """
    daily_table = outputs.table("daily", ["date"])
    applied_table = outputs.table("applied")
    file_totals_table = outputs.table("file_totals", ["file_id", "date"])
    history_totals = outputs.table("history_totals").read_or_build(
        lambda: daily_totals(cast_prices(history)).withColumn("delivered", lit(False))
    )
    daily_table.read_or_build(lambda: _daily_features_from_totals(history_totals))

    if applied_table.exists():
        files = files.join(applied_table.read(), "file_id", "anti")
    has_valid_header = (size("bad_columns") == 0).alias("sound")
    new_files = checkpoint(
        with_headers(files).select(
            "file_id", "file_name", "arrived_at", has_valid_header
        )
    )
    if new_files.isEmpty():
        return daily_table.read()

    lines = cast_prices(data_lines(files.select("file_id", "content")))
    file_totals_table.upsert(
        daily_totals(lines, ["file_id"]).withColumn("delivered", lit(True))
    )
    valid_files = (
        applied_table.create(new_files.schema)
        .read()
        .unionByName(new_files)
        .filter("sound")
    )
    affected_files = valid_files.join(
        new_files.filter("sound").select("file_name").distinct(), "file_name", "semi"
    )
    latest_files = valid_files.groupBy("file_name").agg(
        max_by("file_id", struct("arrived_at", "file_id")).alias("file_id")
    )
    file_totals = file_totals_table.read()
    affected_dates = (
        file_totals.join(affected_files, "file_id", "semi").select("date").distinct()
    )
    affected_dates = broadcast_if_small(affected_dates)
    totals = (
        file_totals.join(latest_files, "file_id", "semi")
        .drop("file_id")
        .unionByName(history_totals)
    )
    daily_table.upsert(
        _daily_features_from_totals(totals.join(affected_dates, "date", "semi")),
        replacing=affected_dates,
    )
    applied_table.append(new_files)
    return daily_table.read()


def _parse_bars(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into bars, retaining the raw text only for malformed lines."""
    malformed_flag = col("malformed")
    diagnostic_cols = {
        "line": col("line"),
        "malformed_fields": filter_names(FIELDS, is_malformed),
    }
    return (
        lines.withColumn("malformed", is_malformed(*FIELDS))
        .withColumns(
            {
                name: when(malformed_flag, value)
                for name, value in diagnostic_cols.items()
            }
        )
        .transform(cast_prices)
        .select("path", "symbol", *FIELDS, "malformed", *diagnostic_cols)
    )


def _daily_features_from_totals(totals: DataFrame) -> DataFrame:
    def count_rows(is_delivered: bool) -> Column:
        return F.sum(when(col("delivered") == is_delivered, col("n_rows")).otherwise(0))

    return (
        totals.groupBy("date")
        .agg(
            *means_from_totals(),
            count_rows(False).alias("n_history"),
            count_rows(True).alias("n_delivered"),
        )
        .transform(drop_incomplete)
        .transform(with_spreads)
        .select("date", *PRICES, *SPREADS, "n_history", "n_delivered")
    )
