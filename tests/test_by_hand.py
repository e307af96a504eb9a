"""Tests of jobs on tiny tables against hand-computed results, independent of the reference SQL."""

import datetime as dt
import math
from hashlib import md5

import pytest

from pricecast.plans import (
    bars,
    daily,
    deliveries,
    direction,
    forecasts,
    series,
    similarity,
)
from pricecast.sources.tables import Outputs
from tests import plain_lstm as plain
from tests.support import NAN, assert_rows, day, timestamp_at_minute, write_tables

UP, DOWN = 1, 0
MODEL = plain.random_model(2, seed=1)
WEIGHTS = plain.to_rows(MODEL)
# 101 closes from 100 to 200, so that day n is scaled to n / 100. Days 80 to 100 are held out.
RISING_CLOSES = [100.0 + n for n in range(101)]
WINDOW_STARTS = [
    *((n, "train") for n in range(70)),
    *((n, "test") for n in range(80, 91)),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *job_args, **tables):
        return job(spark, write_tables(tmp_path, **tables), *job_args)

    return run_job


def make_labelled_bars(*opens_and_labels):
    """Build one bar per day, closing 1.0 above its open for UP and 1.0 below for DOWN."""
    return [
        (n, "A", day(n), float(price), 99.0, 0.0, price + (1.0 if label else -1.0))
        for n, (price, label) in enumerate(opens_and_labels)
    ]


def make_bars_from_closes(closes):
    return [
        (n, "A", day(n), close, close, close, close) for n, close in enumerate(closes)
    ]


def to_raw_rows(typed_bars):
    return [(*map(str, fields), symbol) for _, symbol, *fields in typed_bars]


def held_out(ids):
    """Given five ids, return the one that the seeded split assigns to the test set."""
    return min(ids, key=lambda id_: md5(f"23|{id_}".encode()).hexdigest())


def ramp(start, length=10):
    return [(start + n) / 100 for n in range(length)]


RAW_ROWS = [
    ("2020-1-1", "1", "6", "0", "2", "A"),
    ("2020-01-01", " 3 ", "N/A", "", "NaN", "A"),
    ("2020-1-1", "5", None, "3", "1", "B"),
    ("2020-1-2", "1", "1", "$1", None, "B"),
    ("2020-2-30", "9", "9", "9", "9", "B"),
]


def test_raw_rows_are_cast_and_averaged(run):
    typed_df = run(daily.typed_price_rows, price_rows=RAW_ROWS[1:2])
    assert_rows(typed_df, [("A", day(0), 3.0, None, None, None, ["high"])])
    market_df = run(daily.daily_market_features, price_rows=RAW_ROWS)
    assert_rows(market_df, [(day(0), 3.0, 6.0, 1.5, 1.5, -1.5, 4.5)])
    assert_rows(
        run(daily.daily_symbol_features),
        [("A", day(0), 2.0, 6.0, 0.0, 2.0, 0.0, 6.0, UP)],
    )


def test_malformed_fields_and_dropped_days_are_reported(run):
    assert_rows(
        run(daily.dropped_days_report, price_rows=RAW_ROWS),
        [("B", day(0), 1, ["high"], False), ("B", day(1), 1, ["low", "close"], True)],
    )
    assert_rows(
        run(daily.price_field_quality).filter("n_malformed > 0"),
        [
            ("A", "high", 1, 0, 1, "N/A"),
            ("B", "low", 2, 0, 1, "$1"),
            ("B", "date", 2, 0, 1, "2020-2-30"),
        ],
    )


def test_csv_validation_reports_first_failed_check_per_file(run):
    header = "close,low,high,open,date\n"
    lines = ["1,1,1,,2020-1-1\n\n", "x,y,1,1,never", "1,1,1,1,never\n1,1,1,1,2020-1-1"]
    contents = [*(header + text for text in lines), "date,open\n2020-1-1,1"]
    files = [
        (n, "prices.csv", timestamp_at_minute(0), content)
        for n, content in enumerate(contents)
    ]
    assert_rows(
        run(deliveries.price_csv_validation, price_files=files),
        [
            (0, "ok", [], 1, 0, 0),
            (1, "malformed_price", [], 1, 2, 1),
            (2, "malformed_date", [], 2, 0, 1),
            (3, "bad_header", ["high", "low", "close"], 1, None, None),
        ],
    )


def test_updates_restate_only_changed_days(run):
    bar_rows = make_labelled_bars((10, UP), (10, UP), (10, UP))
    updates = [
        (1, 0, timestamp_at_minute(1), False, "A", day(0), 10.0, 99.0, 0.0, 7.0),
        (2, 0, timestamp_at_minute(0), True, *bar_rows[0][1:]),
        (3, 1, timestamp_at_minute(0), False, "A", day(5), *bar_rows[1][3:]),
        (4, 2, timestamp_at_minute(0), False, *bar_rows[2][1:]),
    ]
    assert_rows(
        run(bars.daily_features_restated, price_bars=bar_rows, bar_updates=updates),
        [
            ("A", day(0), "changed", 11.0, 7.0, UP, DOWN),
            ("A", day(1), "removed", 11.0, None, UP, None),
            ("A", day(5), "added", None, 11.0, None, UP),
        ],
    )


def test_ticks_are_ordered_by_timestamp_then_id(run):
    ticks = [
        (3, timestamp_at_minute(0), 6.0),
        (2, timestamp_at_minute(1), 2.0),
        (1, timestamp_at_minute(1), 10.0),
        (4, timestamp_at_minute(2), NAN),
    ]
    daily_df = run(daily.ticks_to_daily_features, index_ticks=ticks)
    assert_rows(daily_df, [(day(0), 6.0, 10.0, 2.0, 2.0, -4.0, 8.0, DOWN, 3)])
    expected = [(3, 0, 0.5, "train"), (1, 1, 1.0, "train"), (2, 2, 0.0, "test")]
    assert_rows(run(series.long_series_scaled_split), expected)


def test_min_max_scaling_on_full_series_and_train_only(run):
    ranges_df = run(
        series.symbol_close_range, price_bars=make_bars_from_closes([2.0, 4.0, 10.0])
    )
    assert_rows(ranges_df, [("A", 3, 2.0, 10.0, 8.0)])
    scaled_df = run(series.symbol_scaled_series).select("idx", "value", "split")
    assert_rows(scaled_df, [(0, 0.0, "train"), (1, 0.25, "train"), (2, 1.0, "test")])
    assert_rows(
        run(series.symbol_scaled_train_only), [("A", day(2), 10.0, 2.0, 4.0, 4.0, True)]
    )


def test_windows_do_not_cross_train_test_boundary(run):
    assert_rows(
        run(
            series.symbol_training_windows,
            price_rows=to_raw_rows(make_bars_from_closes(RISING_CLOSES)),
        ),
        [
            ("A", n, split, day(n + 10), ramp(n), (n + 10) / 100)
            for n, split in WINDOW_STARTS
        ],
    )
    assert_rows(
        run(series.naive_forecast_errors),
        [
            ("A", "train", 70, 0.0035, 0.01, 0.01),
            ("A", "test", 11, 0.00055, 0.01, 0.01),
        ],
    )
    horizon_df = run(
        series.symbol_horizon_windows, price_bars=make_bars_from_closes(RISING_CLOSES)
    )
    assert_rows(
        horizon_df.select("start_idx", "x", "y"),
        [
            (n, ramp(n, 20), (n + 24) / 100 if n < 56 else None)
            for n in [*range(61), 80, 81]
        ],
    )


def test_only_down_day_is_misclassified_when_held_out(run):
    holdout_date = held_out(map(day, range(5)))
    rows = to_raw_rows(
        make_labelled_bars(*[(n, day(n) != holdout_date) for n in range(5)])
    )
    expected = [("train", 4, 4, 1.0), ("test", 1, 0, 0.0)]
    assert_rows(run(direction.market_direction_accuracy, price_rows=rows), expected)
    assert_rows(run(direction.symbol_direction_accuracy).drop("symbol"), expected)
    votes_df = (
        run(direction.market_direction_votes).filter("split = 'test'").drop("open")
    )
    assert_rows(votes_df, [(holdout_date, "test", 4, 0, UP, DOWN)])


def test_knn_neighbors_and_votes_for_held_out_bar(run):
    holdout_id = held_out(range(5))
    a, b, c, d = (n for n in range(5) if n != holdout_id)
    samples_by_id = {
        holdout_id: (10, DOWN),
        a: (11, DOWN),
        b: (13, UP),
        c: (7, UP),
        d: (20, UP),
    }
    bar_rows = make_labelled_bars(*(samples_by_id[n] for n in range(5)))
    holdout_df = run(series.random_holdout_split, price_bars=bar_rows).filter(
        "split = 'test'"
    )
    assert_rows(holdout_df.select("bar_id"), [(holdout_id,)])
    expected_neighbors = [
        (holdout_id, 1, a, 1.0, DOWN),
        (holdout_id, 2, b, 3.0, UP),
        (holdout_id, 3, c, 3.0, UP),
    ]
    assert_rows(run(similarity.knn_neighbors, 3), expected_neighbors)
    multi_feature_df = run(similarity.knn_neighbors_multi_feature, ["open", "close"], 2)
    assert_rows(
        multi_feature_df,
        [(holdout_id, 1, a, math.sqrt(2)), (holdout_id, 2, c, math.sqrt(10))],
    )
    assert_rows(
        run(direction.knn_pooled_predictions, 2), [(holdout_id, 1, 1, UP, DOWN)]
    )
    assert_rows(
        run(direction.knn_k_sweep, 2),
        [(1, "test", 1, 1, 1.0), (1, "train", 4, 4, 1.0)]
        + [(2, "test", 1, 0, 0.0), (2, "train", 4, 3, 0.75)],
    )


def test_leave_one_out_accuracy_excludes_self_match(run):
    bar_rows = make_labelled_bars((1, UP), (2, UP), (4, DOWN), (9, UP))
    accuracy_df = run(direction.knn_leave_one_out_accuracy, 1, price_bars=bar_rows)
    assert_rows(accuracy_df, [("A", 4, 2, 0.5, 4)])


def test_cross_validation_selects_small_k_for_small_clusters(run):
    # Five folds of one bar each, so fold assignment does not affect the result.
    bar_rows = make_labelled_bars((1, DOWN), (2, DOWN), (20, UP), (21, UP), (22, UP))
    assert_rows(
        run(direction.knn_cross_validated_k, price_bars=bar_rows),
        [("A", 5, 1, 1.0, 0.6)],
    )


def test_backtests_have_no_lookahead(run):
    bar_rows = make_labelled_bars((1, UP), (9, DOWN), (2, UP), (6, UP), (8, DOWN))
    accuracy_df = run(direction.knn_chrono_accuracy, 1, price_bars=bar_rows)
    assert_rows(accuracy_df, [("A", 1, 1, 1.0, UP, 0.0)])
    walk_forward_df = run(direction.knn_walk_forward, 1).select("bar_id", "prediction")
    assert_rows(walk_forward_df, [(1, UP), (2, UP), (3, DOWN), (4, DOWN)])


def test_next_day_direction_uses_next_day_labels_of_neighbors(run):
    bar_rows = make_labelled_bars(
        (5, UP), (5, DOWN), (5, UP), (5, DOWN), (5, UP), (5, UP)
    )
    predictions_df = run(direction.knn_next_day_direction, 2, price_bars=bar_rows)
    assert_rows(predictions_df, [("A", day(4), day(5), DOWN, UP)])


def test_quotes_are_classified_and_upserted_on_rerun(spark, run, out_dir):
    bar_rows = make_labelled_bars((1, UP), (5, DOWN), (9, DOWN))
    quotes = [
        (1, "A", timestamp_at_minute(0), 3.0),
        (2, "NEW", timestamp_at_minute(0), 3.0),
    ]
    pairs_df = run(
        similarity.quote_pair_distances, price_bars=bar_rows, open_quotes=quotes
    )
    assert_rows(
        pairs_df, [(1, day(0), 2.0, UP), (1, day(1), 2.0, DOWN), (1, day(2), 6.0, DOWN)]
    )
    assert_rows(run(similarity.quote_nearest_days, 1), [("A", 1, 1, day(0), 2.0, 1.0)])

    unmatched_row = (2, 0, 0, None, None)
    assert_rows(
        run(direction.knn_classify_quotes, out_dir, 2),
        [(1, 1, 1, UP, 2.0), unmatched_row],
    )
    run(
        direction.knn_classify_quotes,
        out_dir,
        2,
        open_quotes=[(1, "A", timestamp_at_minute(0), 8.0)],
    )
    predictions_df = Outputs(spark, out_dir).table("predictions").read()
    assert_rows(predictions_df, [(1, 0, 2, DOWN, 3.0), unmatched_row])


def test_both_models_are_evaluated_on_same_days(run):
    # Close equals open, which is labelled UP, except that the last four days open higher (DOWN).
    bar_rows = [
        (n, s, d, price + (n > 96), *rest)
        for n, s, d, price, *rest in make_bars_from_closes(RISING_CLOSES)
    ]
    # A constant forecast of 192.5 predicts UP on days 90 to 92 and DOWN on days 93 to 100.
    constant_weights = [
        (*key, 0.925 if key[0] == "b_y" else 0.0) for *key, _ in WEIGHTS
    ]
    counts_df = run(
        direction.direction_model_comparison,
        price_bars=bar_rows,
        shared_weights=constant_weights,
    )
    assert_rows(counts_df, [("A", 11, 7, 7, 3)])


def test_forecasts_are_rescaled_to_price_units(run):
    first_step = plain.forecast(MODEL, ramp(91))
    second_step = plain.forecast(MODEL, [*ramp(92, 9), first_step])
    tables = {
        "price_bars": make_bars_from_closes(RISING_CLOSES),
        "shared_weights": WEIGHTS,
    }
    forecast_df = run(forecasts.multi_day_close_forecast, 2, **tables)
    assert_rows(
        forecast_df,
        [
            ("A", n, day(100), y, 100 + 100 * y)
            for n, y in [(1, first_step), (2, second_step)]
        ],
    )
    scaled_forecasts = {n: plain.forecast(MODEL, ramp(n)) for n, _ in WINDOW_STARTS}
    assert_rows(
        run(forecasts.symbol_forecast_vs_observed).select(
            "target_date", "close", "forecast_close"
        ),
        [(day(n + 10), n + 110.0, 100 + 100 * y) for n, y in scaled_forecasts.items()],
    )


def test_long_series_windows_and_monthly_forecast_errors(run):
    ticks = [
        (n, timestamp_at_minute(n), price) for n, price in enumerate(RISING_CLOSES)
    ]
    windows_df = run(
        series.long_series_windows, index_ticks=ticks, shared_weights=WEIGHTS
    )
    assert_rows(
        windows_df, [(n, s, n + 10, ramp(n), (n + 10) / 100) for n, s in WINDOW_STARTS]
    )
    test_windows = [(ramp(n), (n + 10) / 100) for n in range(80, 91)]
    assert_rows(
        run(forecasts.long_series_forecast_errors).filter("split = 'test'").drop("mae"),
        [
            (
                "test",
                dt.date(2020, 1, 1),
                11,
                plain.loss(MODEL, test_windows),
                plain.rmse(MODEL, test_windows),
            )
        ],
    )
