"""Tests for file ingestion and update merges: arbitrary batching, crash recovery and idempotency."""

import gzip

import pytest
from pyspark.sql.functions import regexp_extract, substring_index

from pricecast.plans import bars_sql, deliveries_sql
from pricecast.plans.bars import bars_apply_updates
from pricecast.plans.deliveries import (
    apply_deliveries,
    daily_features_incremental,
    ingest_price_csv,
)
from pricecast.sources import price_csv
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    collect_rows,
    stopping_before,
    write_tables,
)

TYPED_LINES = (
    f"SELECT file_id, symbol, date, open, high, low, close FROM {deliveries_sql.LINES}"
)


def write_delivery_files(input_dir, files):
    input_dir.mkdir(exist_ok=True)
    for file_id, _, _, content in files:
        (input_dir / f"prices 100% é {file_id}.csv").write_bytes(content.encode())
    return str(input_dir)


def with_file_id(df):
    file_id = regexp_extract("path", r"%20([0-9]+)\.csv", 1).cast("long")
    return df.withColumn("path", file_id).withColumnRenamed("path", "file_id")


def test_ingestion_is_exactly_once_across_crashes_and_new_files(
    spark, odd_data, tmp_path, out_dir
):
    files = odd_tables.price_files()
    outputs = Outputs(spark, out_dir)
    input_dir = write_delivery_files(tmp_path / "in", files[:7])
    with stopping_before("bars"):
        ingest_price_csv(spark, input_dir, out_dir)
    write_delivery_files(tmp_path / "in", files[7:])
    ingest_price_csv(spark, input_dir, out_dir)
    bars_df = with_file_id(ingest_price_csv(spark, input_dir, out_dir))

    assert_matches_sql(bars_df.drop("malformed"), odd_data, TYPED_LINES)
    assert (
        outputs.table("quarantine").read().count()
        == bars_df.filter("malformed").count()
        == 4
    )
    empty_file_rows = [
        (file_id, ["date", "open", "high", "low", "close"]) for file_id in (8, 9)
    ]
    assert_rows(
        with_file_id(outputs.table("refused").read()).drop("reason", "load"),
        [
            (6, ["close"]),
            (7, ["date", "open", "close"]),
            (11, ["high", "low", "close"]),
            *empty_file_rows,
        ],
    )


def test_large_file_header_applies_to_all_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"{i},{day(i)},1,2,3" for i in range(1000)]
    content = "\n" * 3000 + "\n".join(["close,date,open,high,low", *lines])
    bars_df = ingest_price_csv(
        spark, write_delivery_files(tmp_path / "in", [(1, "", None, content)])
    )
    assert_rows(
        bars_df.select("date", "close"), [(day(n), float(n)) for n in range(1000)]
    )


def test_small_files_are_coalesced_into_few_output_files(spark, tmp_path):
    files = [
        (n, "", None, f"date,open,high,low,close\n2020-1-1,1,1,1,{n}")
        for n in range(640)
    ]
    bars_df = ingest_price_csv(spark, write_delivery_files(tmp_path / "in", files))
    assert_rows(
        with_file_id(bars_df).select("file_id", "close"),
        [(n, float(n)) for n in range(640)],
    )
    assert len(bars_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("large_bytes", [10, 1_000])
def test_whole_file_and_line_based_reads_match(
    spark, tmp_path, monkeypatch, large_bytes
):
    monkeypatch.setattr(price_csv, "LARGE_FILE_BYTES", large_bytes)
    content = "\ufeff \r\nclose,date,open,high,low\r1\r\n\n2\n3".encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    assert_rows(
        ingest_price_csv(spark, str(tmp_path)).select("close"), zip([1.0, 2.0, 3.0] * 2)
    )


def test_skipped_files_are_recorded_with_reason(spark, tmp_path, out_dir):
    def write_csv(name, close, header="date,open,high,low,close"):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(f"{header}\n2020-1-1,1,1,1,{close}\n")

    for name in ("a.csv", "_b.csv", "deep/.c.csv"):
        write_csv(name, 1)
    write_csv("d.csv", 2, header="day")
    ingest_price_csv(spark, f"{tmp_path}/in", out_dir)
    write_csv("a.csv", 30)
    write_csv("d.csv", 40)
    ingest_price_csv(spark, f"{tmp_path}/in", out_dir)
    bars_df = ingest_price_csv(spark, f"{tmp_path}/in", out_dir)

    name, reason = substring_index("path", "/", -1), substring_index("reason", " ", 1)
    assert_rows(bars_df.select(name, "close"), [("a.csv", 1.0), ("d.csv", 40.0)])
    assert_rows(
        Outputs(spark, out_dir).table("refused").read().select(name, reason),
        [
            ("_b.csv", "name"),
            (".c.csv", "name"),
            ("d.csv", "header"),
            ("a.csv", "rewritten"),
        ],
    )


def test_empty_directory_produces_empty_table(spark, tmp_path):
    assert (
        ingest_price_csv(spark, write_delivery_files(tmp_path / "in", [])).count() == 0
    )


@pytest.mark.parametrize(
    ("first", "stop"), [("file_id < 6", "applied"), ("file_id >= 6", "daily")]
)
def test_incremental_deliveries_match_full_rebuild(
    spark, odd_data, out_dir, first, stop
):
    history_df, files_df = (
        read_table(spark, odd_data, name) for name in ("price_rows", "price_files")
    )
    outputs = Outputs(spark, out_dir)
    apply_deliveries(history_df, files_df.filter(first), outputs)
    with stopping_before(stop):
        apply_deliveries(history_df, files_df, outputs)
    apply_deliveries(history_df, files_df, outputs)
    version = outputs.table("daily").version()

    daily_df = apply_deliveries(history_df, files_df, outputs)
    assert_matches_sql(daily_df, odd_data, deliveries_sql.DAILY_FEATURES_INCREMENTAL)
    assert outputs.table("daily").version() == version
    assert outputs.table("applied").read().count() == files_df.count()
    assert spark.read.parquet(outputs.table("daily").folders()[-1]).count() < 10


def test_deliveries_apply_without_adaptive_execution(spark, odd_data, setting):
    setting("spark.sql.adaptive.enabled", "false")
    daily_df = daily_features_incremental(spark, odd_data)
    assert_matches_sql(daily_df, odd_data, deliveries_sql.DAILY_FEATURES_INCREMENTAL)


def test_update_merge_is_order_independent_and_idempotent(
    spark, odd_data, tmp_path, out_dir
):
    bars = odd_tables.price_bars()
    updates = odd_tables.bar_updates()
    newer_updates = sorted(updates, key=lambda update: (update[2], update[0]))[
        len(updates) // 2 :
    ]
    partial_data_dir = write_tables(
        tmp_path, price_bars=bars, bar_updates=newer_updates
    )
    partial_df = bars_apply_updates(spark, partial_data_dir, out_dir)
    with stopping_before("bars"):
        bars_apply_updates(spark, odd_data, out_dir)
    stored_df = Outputs(spark, out_dir).table("bars").read()
    assert_rows(
        stored_df.filter("not deleted").select(*partial_df.columns),
        collect_rows(partial_df),
    )

    for _ in range(2):
        merged_df = bars_apply_updates(spark, odd_data, out_dir)
        assert_matches_sql(merged_df, odd_data, bars_sql.BARS_APPLY_UPDATES)
