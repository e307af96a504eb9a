"""K-nearest-neighbour (kNN) joins used by the jobs.

A join keeps the query's columns and adds ``neighbors``, an array of at most k structs, nearest
first. Keeping them in one row avoids another shuffle for a downstream vote or average.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    xxhash64,
)

from pricecast.functions.prices import feature_distance, is_present
from pricecast.operators.neighbors.cells import CellIndex, SearchSpec
from pricecast.operators.neighbors.line import LineIndex, has_dense_ties
from pricecast.operators.neighbors.periods import (
    split_long_histories,
    search_within_periods,
)
from pricecast.operators.neighbors.space import SpatialIndex
from pricecast.operators.ordering import first_per_group
from pricecast.operators.skew import SALT, broadcast_if_small, salt_hot_keys, task_count
from pricecast.operators.splits import is_daily
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_positive_ints

# A query that is paired with every day of a series is far more work than an ordinary row.
PAIRED_QUERIES_PER_SALT = 1_000
PAIRED_QUERIES_PER_TASK = 2_000


def build_index(train_df: DataFrame, spec: SearchSpec) -> CellIndex:
    """Build a search index over the candidates. ``train_df`` and the queries are read more than
    once, so checkpoint whichever is expensive to compute.

    ``LineIndex`` computes a distance for every potential tie. When ties are dense, ``SpatialIndex``
    returns the same neighbours by splitting the ties across cells and taking only k from each.
    """
    if len(spec.features) > 1:
        return SpatialIndex(train_df, spec)
    if not is_daily(train_df, spec.id_col) and has_dense_ties(train_df, spec):
        return SpatialIndex(train_df, replace(spec, reach=1.0))
    return LineIndex(train_df, spec)


def knn_join(
    queries_df: DataFrame,
    train_df: DataFrame,
    spec: SearchSpec,
    query_id: str | None = None,
) -> DataFrame:
    """Join each query to its nearest rows in ``train_df``; a row may be its own neighbour.

    ``query_id`` identifies a query within its keys, and defaults to the candidates' id column.
    """
    return build_index(train_df, spec).find(queries_df, query_id or spec.id_col)


def neighbors_excluding_self(id_col: str, k: int) -> Column:
    """Return the k nearest neighbours excluding the row itself. Requires a search for k + 1."""
    return F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["neighbor_id"] != col(id_col)),
        1,
        k,
    )


def knn_join_other_folds(df: DataFrame, spec: SearchSpec, folds: int) -> DataFrame:
    """Join each row to its nearest neighbours outside its own ``fold``."""
    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    train_df = df.withColumn("fold", explode(other_folds))
    return knn_join(df, train_df, replace(spec, keys=[*spec.keys, "fold"]))


def knn_join_earlier(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Join each row to its nearest neighbours with a strictly earlier ``date``.

    A short history is searched in one task, after one shuffle. A long one is split into periods
    that are searched the same way, and the results are merged with those from earlier periods.
    """
    date_keys = [*spec.keys, "date"]
    df = checkpoint(df.filter(is_present(*date_keys)))
    periods_df = broadcast_if_small(split_long_histories(df, spec.keys))
    short_history_df = search_within_periods(
        df.join(periods_df, date_keys, "anti").withColumn("_period", lit(0)), spec
    )
    short_history_df = short_history_df.select(*df.columns, "neighbors")
    if periods_df.isEmpty():
        return short_history_df

    long_history_df = checkpoint(df.join(periods_df, date_keys))
    same_period_df = search_within_periods(
        long_history_df.filter("not _alone").select(*df.columns, "_period"), spec
    )
    neighbors_df = same_period_df.unionByName(
        _knn_join_earlier_periods(long_history_df, spec).select(*same_period_df.columns)
    )
    nearest = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, spec.k)
    return short_history_df.unionByName(
        neighbors_df.groupBy(*df.columns).agg(nearest.alias("neighbors"))
    )


def explode_neighbors(neighbors_df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``neighbors`` into one row per query and neighbour, with a 1-based ``rank``."""
    ranked_df = neighbors_df.select(
        *columns, posexplode("neighbors").alias("rank", "neighbor")
    )
    return ranked_df.select(*columns, (col("rank") + 1).alias("rank"), "neighbor.*")


def pair_distances(
    queries_df: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    query_id: str,
    features: Sequence[str] = ("open",),
) -> DataFrame:
    """Pair each query with every day of its series and add their ``distance``.

    Use this when the pairs themselves are needed. A query has at most one pair per calendar day,
    so the output is linear in the number of queries. Partitions are sized by query count, because
    Spark's sizing by input bytes does not account for the join's fan-out.
    """
    require_positive_ints(keys=len(keys))
    query_aliases = {name: f"_query_{name}" for name in features}
    queries_df = queries_df.select(*keys, query_id, *features).withColumnsRenamed(
        query_aliases
    )
    distance = feature_distance(
        [col(c) for c in query_aliases.values()], [col(c) for c in query_aliases]
    )
    n_partitions = math.ceil(queries_df.count() / PAIRED_QUERIES_PER_TASK)
    n_partitions = max(n_partitions, task_count(queries_df.sparkSession))
    # Adding zero keeps the salt non-literal; Spark would drop a literal join key and shuffle again.
    salt = col(SALT) + xxhash64(*keys) % 1
    queries_df, days = (
        df.withColumn(SALT, salt).repartition(n_partitions, *keys, SALT)
        for df in salt_hot_keys(
            queries_df, days, keys, query_id, PAIRED_QUERIES_PER_SALT
        )
    )
    pairs_df = queries_df.join(days, [*keys, SALT])
    return pairs_df.withColumn("distance", distance).drop(SALT, *query_aliases.values())


def top_k_per_query(
    pairs_df: DataFrame,
    query_id: str,
    neighbor_id: str,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each query's k nearest pairs with their ``rank``, breaking ties by lowest neighbour id.

    ``query_id`` identifies a query within its ``keys``, as a date does within a series.
    """
    require_positive_ints(k=k)
    return first_per_group(pairs_df, [*keys, query_id], ["distance", neighbor_id], k)


def _knn_join_earlier_periods(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Find each row's ``neighbors`` in earlier periods, returning one row per span of periods.

    The numbers of an earlier and a later period share a binary prefix, followed by a bit that is 0
    for the earlier and 1 for the later. One kNN join per bit therefore covers every earlier period
    exactly once, with overhead logarithmic in the group's own period count.
    """
    n_bits = length(F.bin("_last_period"))
    prefix = expr("shiftright(_period, _bit)")
    by_bit_df = df.withColumn("_bit", explode(sequence(lit(0), n_bits - 1)))
    by_bit_df = by_bit_df.withColumns(
        {"_span": shiftright(prefix, 1), "_later": prefix % 2 == 1}
    )
    by_bit_df = by_bit_df.drop("_alone", "_period", "_last_period")
    spec = replace(spec, keys=[*spec.keys, "_bit", "_span"])
    return knn_join(by_bit_df.filter("_later"), by_bit_df.filter("not _later"), spec)
