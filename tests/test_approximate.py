"""Tests that the approximate jobs stay within their error bounds."""

import datetime as dt
import math
from itertools import product

import numpy as np
import pytest

from pricecast.operators.neighbors import cells
from pricecast.plans import inputs_sql
from pricecast.plans.daily import approx_daily_coverage
from pricecast.plans.series import approx_chrono_cutoff
from pricecast.plans.similarity import approx_similar_bars, approx_similar_windows
from tests.support import (
    timestamp_at_minute,
    collect_rows,
    run_sql,
    sample_data_dir,
    write_tables,
)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_data, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 300)
    return odd_data if request.param == "odd" else sample_data_dir("sf0.01")


def assert_mostly_nearest(results, queries, candidates):
    """Assert that each query has seven valid, ranked neighbours and overall recall exceeds 95%.

    ``results`` holds (query, rank, neighbour, distance) rows. ``queries`` and ``candidates``
    map ids to feature vectors.
    """
    ids = np.array(list(candidates))
    vectors = np.array(list(candidates.values()))
    results, hits = sorted(results), 0
    assert [row[:2] for row in results] == list(product(sorted(queries), range(1, 8)))
    for offset in range(0, len(results), 7):
        (query_id, *_), _, neighbors, distances = zip(*results[offset : offset + 7])
        exact_distances = np.linalg.norm(vectors - queries[query_id], axis=1)
        assert len(set(neighbors) - {query_id}) == 7 and list(distances) == sorted(
            distances
        )
        recomputed_distances = np.array(
            [math.dist(candidates[n], queries[query_id]) for n in neighbors]
        )
        assert np.abs(recomputed_distances - distances).max() < 1e-9
        hits += np.count_nonzero(
            recomputed_distances
            <= np.partition(exact_distances[ids != query_id], 6)[6] + 1e-9
        )
    assert hits / len(results) > 0.95


def test_similar_bars(spark, data_dir):
    sql = f"SELECT bar_id, [open, high, low, close] FROM {inputs_sql.COMPLETE_BARS}"
    bars = dict(collect_rows(run_sql(data_dir, sql)))
    assert_mostly_nearest(
        collect_rows(approx_similar_bars(spark, data_dir)), bars, bars
    )


def test_similar_windows(spark, data_dir):
    sql = f"SELECT window_id, x, y, split FROM {inputs_sql.VALID_WINDOWS}"
    windows = collect_rows(run_sql(data_dir, sql))
    results = collect_rows(approx_similar_windows(spark, data_dir))
    assert {row[2:4] for row in results} <= {
        (window_id, y) for window_id, _, y, _ in windows
    }
    assert_mostly_nearest(
        [row[:3] + row[4:] for row in results],
        {window_id: x for window_id, x, _, split in windows if split == "test"},
        {
            window_id: x
            for window_id, x, y, split in windows
            if split == "train" and y is not None
        },
    )


def test_daily_coverage(spark, data_dir):
    sql = f"""SELECT date, count(*), count(DISTINCT symbol), list(close) FILTER (close NOTNULL)
              FROM {inputs_sql.PARSED_ROWS} WHERE date NOTNULL GROUP BY date ORDER BY date"""
    actual = sorted(approx_daily_coverage(spark, data_dir).collect())
    expected = run_sql(data_dir, sql)
    for row, (date, n_rows, n_symbols, closes) in zip(
        actual, collect_rows(expected), strict=True
    ):
        assert (row.date, row.n_rows) == (date, n_rows)
        assert row.n_symbols == pytest.approx(n_symbols, rel=0.03, abs=1)
        if closes is None:
            assert row.mean_close is None and row.median_close is None
        else:
            assert row.mean_close == pytest.approx(np.mean(closes))
            below_above_masks = np.less(closes, row.median_close), np.greater(
                closes, row.median_close
            )
            assert np.sum(below_above_masks, axis=1).max() <= 0.51 * len(closes) + 1


def test_chrono_cutoff(spark, data_dir):
    timestamps = run_sql(data_dir, f"SELECT ts FROM {inputs_sql.VALID_TICKS}")[
        "ts"
    ].to_pylist()
    ((n, cutoff, n_train, n_test),) = collect_rows(
        approx_chrono_cutoff(spark, data_dir)
    )
    assert cutoff in timestamps and n == len(timestamps) == n_train + n_test
    assert n_train == sum(ts <= cutoff for ts in timestamps) >= 0.799 * n - 1
    assert sum(ts < cutoff for ts in timestamps) <= 0.801 * n + 1


def test_chrono_cutoff_handles_tied_timestamps_beyond_double_precision(spark, tmp_path):
    far_future_ts = dt.datetime(9000, 1, 1, microsecond=1)
    ticks = [
        (i, far_future_ts if i > 3 else timestamp_at_minute(i), 1.0) for i in range(10)
    ]
    cutoff_df = approx_chrono_cutoff(spark, write_tables(tmp_path, index_ticks=ticks))
    assert collect_rows(cutoff_df) == [(10, far_future_ts, 10, 0)]
