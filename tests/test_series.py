import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, spark_partition_id, when

from pricecast.operators import long_series, ordering, skew
from pricecast.operators.long_series import long_sliding_windows, scaled_long_series
from pricecast.operators.ordering import with_position
from pricecast.operators.series import scaled_series, sliding_windows
from pricecast.operators.splits import is_test, random_split
from pricecast.plans.series import (
    symbol_horizon_windows,
    symbol_scaled_series,
    symbol_training_windows,
)
from pricecast.sources.frames import create_small_df
from tests.support import assert_rows, day, collect_rows


@pytest.fixture
def ramp(spark):
    rows = [("ramp", day(2 * idx), 100.0 + idx) for idx in range(61)]
    rows += [("flat", day(idx), 7.0) for idx in range(61)]
    rows += [("short", day(idx), float(idx)) for idx in range(5)]
    return create_small_df(
        spark, rows, "symbol string, date date, close double"
    ).repartition(5)


@pytest.mark.parametrize(
    ("horizon", "train", "test"), [(1, 38, 3), (3, 36, 1), (4, 35, 0)]
)
def test_windows_do_not_cross_series_or_split_boundaries(ramp, horizon, train, test):
    windows_df = sliding_windows(
        scaled_series(ramp, ["symbol"]), ["symbol"], horizon=horizon
    )
    starts = [("train", s) for s in range(train)] + [
        ("test", 48 + s) for s in range(test)
    ]
    assert_rows(
        windows_df.select("symbol", "split", "start_idx", "x", "y"),
        [
            (
                "ramp",
                split,
                s,
                [(s + step) / 60 for step in range(10)],
                (s + 9 + horizon) / 60,
            )
            for split, s in starts
        ],
    )


@pytest.mark.parametrize(
    ("block", "length", "horizon"), [(13, 10, 1), (4, 5, 3), (1, 1, 1)]
)
def test_blockwise_windows_match_whole_series_windows(
    ramp, monkeypatch, block, length, horizon
):
    monkeypatch.setattr(long_series, "BLOCK_ROWS", block)
    prices_df = ramp.filter("symbol = 'ramp'")
    columns = ["split", "start_idx", "x", "y"]
    expected_df = sliding_windows(scaled_series(prices_df), [], length, horizon)
    blockwise_df = long_sliding_windows(
        scaled_long_series(prices_df, ["date"], "close"), length, horizon
    )
    assert_rows(
        blockwise_df.select(*columns), collect_rows(expected_df.select(*columns))
    )


def test_constant_long_series_is_indexed_with_null_values_and_no_windows(ramp):
    series_df = scaled_long_series(ramp.filter("symbol = 'flat'"), ["date"], "close")
    assert_rows(series_df.select("idx", "value"), [(idx, None) for idx in range(61)])
    assert long_sliding_windows(series_df).isEmpty()


def test_skewed_group_is_ranked_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 100)
    df = spark.range(1000).withColumn(
        "key", when(col("id") < 900, 5).otherwise(col("id"))
    )
    ranked_df = with_position(df.repartition(7), ["key"], ["id"])
    assert_rows(
        ranked_df, [(n, 5, n, 900) if n < 900 else (n, n, 0, 1) for n in range(1000)]
    )
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500
    )


@pytest.mark.parametrize(
    ("count", "share", "size"), [(100, 0.07, 7), (1, 0.2, 1), (36, 0.2, 8)]
)
def test_random_split_has_exact_size(spark, count, share, size):
    assert (
        random_split(spark.range(count), "id", [], share).filter(is_test()).count()
        == size
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    def collect_test_rows(df, seed):
        return set(collect_rows(random_split(df, "id", seed=seed).filter(is_test())))

    df = spark.range(200)
    assert (
        collect_test_rows(df, 1)
        == collect_test_rows(df.repartition(9), 1)
        != collect_test_rows(df, 2)
    )


@pytest.mark.parametrize(("listed", "broadcast"), [(10, 10), (1, 10), (1, 1)])
def test_salting_splits_hot_keys_and_preserves_join_result(
    spark, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    left_df = spark.range(1000).withColumn("key", expr("if(id < 900, id % 2, id)"))
    right_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (950, "d")], "key long, n string"
    )
    salted_df, _ = skew.salt_hot_keys(left_df, right_df, ["key"], "id")
    assert (
        salted_df.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0] < 100
    )
    joined_df = skew.salted_join(left_df, right_df, ["key"], "id", "left")
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "key", "left")))


def test_scaled_series_supports_custom_price_column_and_test_share(spark, odd_data):
    series_df = symbol_scaled_series(spark, odd_data, price="open", test_share=0.5)
    rows = series_df.filter("symbol = 'HOT'").collect()
    assert sum(row.split == "test" for row in rows) == len(rows) / 2
    assert max(rows, key=lambda row: row.open).value == 1.0


def test_split_filter_reads_only_matching_partition(spark, odd_data):
    test_df = symbol_training_windows(spark, odd_data).filter(is_test())
    files = collect_rows(test_df.select(input_file_name()).distinct())
    assert files and all("/split=test/" in file for (file,) in files)


@pytest.mark.parametrize("wrong", [{"length": 0}, {"horizon": 0}, {"horizon": 1.5}])
def test_rejects_invalid_window_length_or_horizon(spark, odd_data, wrong):
    with pytest.raises(ValueError, match="at least 1"):
        symbol_horizon_windows(spark, odd_data, **wrong)


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_rejects_out_of_range_test_share(spark, share):
    with pytest.raises(ValueError, match="test_share"):
        random_split(spark.range(5), "id", test_share=share)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_data, capsys):
    symbol_scaled_series(spark, odd_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(symbol)]" in plan and "bar_id" not in plan
