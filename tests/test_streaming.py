"""Test stream recovery: interrupt each job in its second micro-batch, then restart with a third."""

import os
from pathlib import Path

import pytest

from pricecast.plans import bars_sql, deliveries_sql, forecasts_sql, inputs_sql
from pricecast.plans.inputs import shared_model
from pricecast.sources.catalog import SCHEMAS, read_table_stream, read_table
from pricecast.sources.frames import create_small_df
from pricecast.sources.tables import Outputs
from pricecast.streaming import bars, deliveries, windows
from tests import odd_tables
from tests import plain_lstm as plain
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    timestamp_at_minute,
    stopping_before,
    write_rows,
)


@pytest.fixture
def run_with_a_stop(spark, tmp_path, out_dir):
    def write_batch(table_name, batch_number, rows):
        path = tmp_path / "feed" / f"{batch_number}.parquet"
        write_rows(path, table_name, rows)
        os.utime(path, (batch_number, batch_number))

    def run(job, table_name, batches, stop_before, *side_inputs, write=2):
        def process_available():
            stream_df = read_table_stream(
                spark, str(tmp_path / "feed"), table_name, files_per_batch=1
            )
            return job(stream_df, *side_inputs, out_dir).wait()

        write_batch(table_name, 1, batches[0])
        write_batch(table_name, 2, batches[1])
        with stopping_before(stop_before, write):
            process_available()
        write_batch(table_name, 3, batches[2])
        return process_available()

    return run


def split_into_thirds(rows):
    return [
        rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3] for part in range(3)
    ]


def with_redelivered_rows(batches):
    """Simulate redelivery by duplicating rows within a batch and across batches."""
    first, second, third = batches
    return [first + first[:2], second + first[:3], third + second[-3:]]


def update(update_id, bar_id, sent, date=0, close=2.0, deleted=False, symbol="A"):
    return (
        update_id,
        bar_id,
        timestamp_at_minute(sent * 1440),
        deleted,
        symbol,
        day(date),
        1.0,
        3.0,
        0.0,
        close,
    )


def history(spark, *closes):
    rows = [
        (n, "A", day(n), 1.0, 3.0, 0.0, close)
        for n, close in enumerate(closes, start=1)
    ]
    return create_small_df(spark, rows, SCHEMAS["price_bars"])


def test_market_features(spark, odd_data, out_dir, run_with_a_stop, tiny_limits):
    batches = with_redelivered_rows(split_into_thirds(odd_tables.price_files()))
    daily_df = run_with_a_stop(
        deliveries.live_market_features, "price_files", batches, "daily"
    )
    daily_sql = inputs_sql.days(deliveries_sql.LINES, "date", ", count(*) AS n_lines")
    assert_matches_sql(
        daily_df, odd_data, f"SELECT {', '.join(daily_df.columns)} FROM {daily_sql}"
    )
    rejected_df = Outputs(spark, out_dir).table("refused").read()
    assert_rows(rejected_df.select("file_id"), zip([6, 7, 8, 9, 11]))


@pytest.mark.parametrize("chosen", ["HDFSBacked", None])
def test_newest_bars(run_with_a_stop, out_dir, setting, chosen):
    if chosen:
        provider = (
            f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider"
        )
        setting("spark.sql.streaming.stateStore.providerClass", provider)
    batches = [
        [update(5, 1, sent=2, close=5.0), update(1, 2, sent=0)],
        [
            update(9, 1, sent=1),
            update(2, 2, sent=0, deleted=True),
            update(1, 2, sent=0),
        ],
        [update(5, 1, sent=2, close=5.0), update(3, 3, sent=0, close=NAN)],
    ]
    latest_df = run_with_a_stop(bars.live_newest_bars, "bar_updates", batches, "bars")
    assert_rows(
        latest_df.select("bar_id", "update_id", "deleted", "close", "versions"),
        [(1, 5, False, 5.0, 2), (2, 2, True, 2.0, 2), (3, 3, False, None, 1)],
    )
    assert (chosen or "RocksDB") in Path(out_dir, "bars/stream/offsets/0").read_text()


def test_on_time_means(spark, out_dir, run_with_a_stop):
    batches = [
        [
            update(1, 1, sent=1, close=10.0),
            update(2, 2, sent=0, close=20.0),
            update(3, 1, sent=3),
        ],
        [
            update(4, 2, sent=2, close=30.0),
            update(3, 1, sent=3),
            update(5, 3, sent=9, date=1),
        ],
        [update(6, 1, sent=0, close=99.0), update(7, 2, sent=2, deleted=True)],
    ]
    means_df = run_with_a_stop(bars.live_on_time_means, "bar_updates", batches, "means")
    assert_rows(
        means_df.select("date", "n_bars", "close", "n_late"),
        [(day(0), 2, 20.0, 1), (day(1), 0, None, 1)],
    )
    assert_rows(
        Outputs(spark, out_dir).table("late").read().select("update_id"), [(3,), (5,)]
    )


def test_direction_accuracy(spark, out_dir, run_with_a_stop):
    history_df = history(spark, 2.0, 0.5)
    batches = [
        [update(1, 1, sent=0), update(2, 9, sent=0, symbol="NEW")],
        [
            update(3, 2, sent=0),
            update(1, 1, sent=0),
            update(4, 9, sent=0, deleted=True),
        ],
        [update(5, 9, sent=0, date=1), update(6, 9, sent=0, close=NAN)],
    ]
    job = bars.live_direction_accuracy
    metrics_df = run_with_a_stop(job, "bar_updates", batches, "totals", history_df)
    assert_rows(metrics_df, [(day(0), 2, 1, 0.5), (day(1), 1, 1, 1.0)])
    predictions_df = Outputs(spark, out_dir).table("predictions").read()
    assert_rows(
        predictions_df.select("update_id", "prediction"), [(1, 0), (3, 1), (5, 1)]
    )


def test_scaler_drift(spark, run_with_a_stop):
    batches = [
        [update(1, 1, sent=0, close=0.5), update(2, 1, sent=0, symbol="NEW")],
        [update(3, 1, sent=0, close=4.0), update(1, 1, sent=0, close=0.5)],
        [
            update(4, 1, sent=0, close=4.5),
            update(5, 1, sent=0, close=9.0, deleted=True),
        ],
    ]
    history_df = history(spark, 1.0, 4.0)
    drift_df = run_with_a_stop(
        bars.live_scaler_drift, "bar_updates", batches, "drift", history_df
    )
    assert_rows(
        drift_df,
        [("A", 1.0, 4.0, 3, 0.5, 4.5, 1, 1), ("NEW", None, None, 1, 2.0, 2.0, 0, 0)],
    )


@pytest.mark.parametrize("stop", ["forecasts", "homes"])
def test_next_closes(spark, odd_data, out_dir, run_with_a_stop, stop):
    history_df = read_table(spark, odd_data, "price_bars")
    model = shared_model(spark, odd_data)
    batches = split_into_thirds(odd_tables.bar_updates())
    forecasts_df = run_with_a_stop(
        bars.live_next_closes, "bar_updates", batches, stop, history_df, model, write=3
    )
    forecast_ctes = inputs_sql.forecasts(
        forecasts_sql.latest_windows_sql(bars_sql.UPDATED_DAYS)
    )
    columns = f"symbol, days, last_date, {forecasts_sql.FORECAST_CLOSE}"
    sql = f"WITH RECURSIVE {forecast_ctes} SELECT {columns} FROM forecasts"
    assert_matches_sql(forecasts_df, odd_data, sql)
    initial_df = Outputs(spark, out_dir).table("forecasts").read(version=1)
    assert_rows(
        initial_df.select("symbol").subtract(forecasts_df.select("symbol")), [("a ",)]
    )


def test_single_bar_batch_reads_only_affected_buckets(
    spark, odd_data, tmp_path, out_dir
):
    rows = [
        (n, f"S{n // 12}", day(n % 12), 1.0, 3.0, 0.0, float(n)) for n in range(120)
    ]
    history_df = create_small_df(spark, rows, SCHEMAS["price_bars"])
    model = shared_model(spark, odd_data)

    def process_updates(file_name, updates):
        write_rows(tmp_path / "feed" / file_name, "bar_updates", updates)
        stream_df = read_table_stream(spark, str(tmp_path / "feed"), "bar_updates")
        return bars.live_next_closes(stream_df, history_df, model, out_dir).wait()

    process_updates("1.parquet", [])
    for table_name in ("bars", "homes"):
        target_bucket = (
            Outputs(spark, out_dir)
            .table(table_name)
            .read()
            .filter("bar_id = 0")
            .first()
            .bucket
        )
        files = Path(out_dir, table_name).glob("data-*/bucket=*/*.parquet")
        other_bucket_files = [
            file for file in files if file.parent.name != f"bucket={target_bucket}"
        ]
        assert len(other_bucket_files) > 3
        for file in other_bucket_files:
            # Corrupt the other buckets so that the batch fails if it reads any of them.
            file.write_text("unreadable")
    forecasts_df = process_updates(
        "2.parquet", [update(1, 0, sent=0, deleted=True, symbol="S0")]
    )
    assert_rows(
        forecasts_df.filter("days != 12").select("symbol", "days"), [("S0", 11)]
    )


def test_forecast_errors(spark, odd_data, out_dir, run_with_a_stop):
    rows = odd_tables.model_windows()
    model = shared_model(spark, odd_data)
    job = windows.live_forecast_errors
    batches = with_redelivered_rows(split_into_thirds(rows))
    metrics_df = run_with_a_stop(job, "model_windows", batches, "totals", model)
    expected = []
    for series_id, split in {row[1:3] for row in rows}:
        samples = odd_tables.labelled_windows(split, series_id)
        errors = [
            abs(y - plain.forecast(odd_tables.SHARED_MODEL, x)) for x, y in samples
        ]
        n = len(errors)
        squared_error_sum = sum(error**2 for error in errors)
        skipped_count = sum(row[1:3] == (series_id, split) for row in rows) - n
        metrics = (
            (squared_error_sum / 2, (squared_error_sum / n) ** 0.5, sum(errors) / n)
            if n
            else (None,) * 3
        )
        expected.append((series_id, split, n, skipped_count, *metrics))
    assert_rows(metrics_df, expected)
    forecasts_df = Outputs(spark, out_dir).table("forecasts").read()
    assert_rows(
        forecasts_df.select("window_id"),
        [row[:1] for row in odd_tables.valid_windows()],
    )


def test_online_training(spark, odd_data, run_with_a_stop):
    batches = with_redelivered_rows(split_into_thirds(odd_tables.model_windows()))
    initial_model = shared_model(spark, odd_data)
    job = windows.live_online_training
    forecasts_df = run_with_a_stop(
        job, "model_windows", batches, "models", initial_model
    )
    expected = plain.online_forecasts(
        odd_tables.SHARED_MODEL, odd_tables.valid_windows()
    )
    assert_rows(forecasts_df, expected)


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    write_rows(tmp_path / "1.parquet", "bar_updates", [update(1, 1, sent=0)])
    job = bars.live_newest_bars(
        read_table_stream(spark, str(tmp_path), "bar_updates"), every="1 second"
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.result().count() == 1 and job.queries[0].isActive
    finally:
        job.stop()
