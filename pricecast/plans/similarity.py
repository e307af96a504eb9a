"""Nearest-neighbour search over bars and price windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, get, lit, size

from pricecast.functions.prices import PRICES, is_finite, is_present
from pricecast.operators.daily import with_direction
from pricecast.operators.neighbors.cells import K, SearchSpec
from pricecast.operators.neighbors.join import (
    knn_join,
    explode_neighbors,
    neighbors_excluding_self,
    pair_distances,
    top_k_per_query,
)
from pricecast.operators.series import WINDOW_LENGTH
from pricecast.operators.splits import is_test, is_train
from pricecast.operators.windows import filter_labelled_windows, filter_valid_windows
from pricecast.plans.inputs import (
    SERIES,
    SYMBOL,
    load_bar_days,
    load_complete_bars,
    load_split_bars,
)
from pricecast.sources.catalog import read_table

# Little of a ball's volume lies beyond this fraction of its radius in any one direction, so
# limiting the search radius probes far fewer cells with only a small loss of recall.
APPROXIMATE_REACH = 0.6
WINDOW_VALUES = tuple(f"x{i}" for i in range(WINDOW_LENGTH))


def quote_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each opening quote with every day of its instrument, returning the distance and label.

    Intended as input for custom voting rules; the classifier does not depend on it.
    """
    return _compute_quote_distances(spark, data_dir).select(
        "quote_id", "date", "distance", "label"
    )


def quote_nearest_days(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Find each quote's k nearest same-instrument days by open price, with their price changes."""
    ranked = top_k_per_query(
        _compute_quote_distances(spark, data_dir), "quote_id", "date", k, SYMBOL
    )
    return ranked.select("symbol", "quote_id", "rank", "date", "distance", "close_open")


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Find each test bar's k nearest training bars of the same instrument by open price."""
    bars = load_split_bars(spark, data_dir, SYMBOL, "open", "label")
    neighbors = knn_join(
        bars.filter(is_test()),
        bars.filter(is_train()),
        SearchSpec("bar_id", SYMBOL, k=k),
    )
    ranked = explode_neighbors(neighbors, "bar_id")
    return ranked.select("bar_id", "rank", "neighbor_id", "distance", "neighbor_label")


def knn_neighbors_multi_feature(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PRICES, k: int = K
) -> DataFrame:
    """Find each test bar's k nearest training bars of the same instrument by ``features``."""
    spec = SearchSpec("bar_id", SYMBOL, features, k, carry=())
    bars = load_split_bars(spark, data_dir, SYMBOL, *features)
    neighbors = knn_join(bars.filter(is_test()), bars.filter(is_train()), spec)
    return explode_neighbors(neighbors, "bar_id").select(
        "bar_id", "rank", "neighbor_id", "distance"
    )


def approx_similar_bars(
    spark: SparkSession, data_dir: str, k: int = K, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Find each bar's k nearest other bars across all instruments; ``reach=1`` is exact."""
    bars = load_complete_bars(spark, data_dir, *PRICES)
    spec = SearchSpec(
        "bar_id", (), PRICES, k, carry=(), reach=reach, rounded=False
    ).with_spare()
    neighbors = knn_join(bars, bars, spec).withColumn(
        "neighbors", neighbors_excluding_self("bar_id", k)
    )
    return explode_neighbors(neighbors, "bar_id").select(
        "bar_id", "rank", "neighbor_id", "distance"
    )


def approx_similar_windows(
    spark: SparkSession, data_dir: str, k: int = K, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Find each test window's approximate nearest neighbours across all series, with targets."""
    spec = SearchSpec("window_id", (), WINDOW_VALUES, k, ["y"], reach, rounded=False)
    neighbors = _find_similar_windows(
        read_table(spark, data_dir, "model_windows"), spec
    )
    ranked = explode_neighbors(neighbors, "window_id")
    return ranked.select("window_id", "rank", "neighbor_id", "neighbor_y", "distance")


def window_analog_forecast(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Forecast each test window as the mean target of its series' k nearest training windows."""
    spec = SearchSpec("window_id", SERIES, WINDOW_VALUES, k, ["y"])
    neighbors = _find_similar_windows(
        read_table(spark, data_dir, "model_windows"), spec
    )
    target_sum = aggregate("neighbors.neighbor_y", lit(0.0), lambda acc, y: acc + y)
    return neighbors.select(
        "window_id",
        "series_id",
        col("neighbors.neighbor_id").alias("neighbor_ids"),
        (target_sum / size("neighbors")).alias("y_pred"),
        "y",
    )


def _compute_quote_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "open_quotes").filter(is_present("symbol"))
    daily = with_direction(load_bar_days(spark, data_dir))
    return pair_distances(quotes.filter(is_finite("open")), daily, SYMBOL, "quote_id")


def _find_similar_windows(windows: DataFrame, spec: SearchSpec) -> DataFrame:
    feature_columns = [get("x", i).alias(name) for i, name in enumerate(WINDOW_VALUES)]
    columns = ["window_id", *spec.keys, "y", *feature_columns]
    queries = filter_valid_windows(windows.filter(is_test())).select(*columns)
    return knn_join(
        queries,
        filter_labelled_windows(windows.filter(is_train())).select(*columns),
        spec,
    )
