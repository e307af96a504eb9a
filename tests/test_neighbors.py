import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, spark_partition_id

from pricecast.operators.neighbors import cells, geometry, periods
from pricecast.operators.neighbors.cells import SearchSpec
from pricecast.operators.neighbors.join import (
    build_index,
    knn_join,
    knn_join_earlier,
    pair_distances,
    top_k_per_query,
)
from pricecast.operators.neighbors.line import LineIndex
from pricecast.operators.neighbors.votes import knn_vote
from pricecast.plans.direction import (
    market_direction_accuracy,
    symbol_direction_accuracy,
)
from pricecast.sources.frames import create_small_df
from pricecast.sources.workspace import checkpoint
from tests.support import assert_rows, day, collect_rows


def brute_force_knn(point, candidates, k):
    """Return the ids of the k nearest candidates, which are given as ``(id, point)`` pairs."""
    distances = [
        (math.floor(math.dist(point, p) * 1e9 + 0.5), row_id)
        for row_id, p in candidates
    ]
    return [row_id for _, row_id in sorted(distances)[:k]]


def generate_edge_case_points(rng, count, n_dims):
    """Generate duplicates (about a third), grid points, near ties, Gaussian points and outliers."""
    grid = rng.integers(0, 12, (count, n_dims)) / 10
    point_sets = [
        np.full((count, n_dims), 0.5),
        grid,
        grid + rng.integers(-3, 4, (count, n_dims)) * 3.1e-10,
        rng.normal(size=(count, n_dims)),
        rng.normal(size=(count, n_dims)) * 1e4,
    ]
    return np.choose(
        rng.choice(5, (count, 1), p=[0.33, 0.2, 0.2, 0.25, 0.02]), point_sets
    )


def make_point_rows(spark, rng, count, n_dims):
    keys = rng.choice(
        ["hot", "cold", f"only{count}"], count, p=[0.9, 0.09, 0.01]
    ).tolist()
    ids = rng.permutation(count).tolist()
    points = generate_edge_case_points(rng, count, n_dims).tolist()
    rows = [(key, row_id, *point) for key, row_id, point in zip(keys, ids, points)]
    schema = ", ".join(
        ["key string", "id long", *[f"f{n} double" for n in range(n_dims)]]
    )
    return rows, create_small_df(spark, rows, schema)


@pytest.mark.parametrize(
    ("k", "expected"),
    [
        (1, [(101, [1], 1), (102, [2], 0), (103, [5], 0)]),
        (2, [(101, [1, 2], 1), (102, [2, 3], 1), (103, [5, 4], 0)]),
        (3, [(101, [1, 2, 3], 1), (102, [2, 3, 4], 0), (103, [5, 4, 2], 0)]),
        (
            7,
            [
                (101, [1, 2, 3, 4, 5], 0),
                (102, [2, 3, 4, 1, 5], 0),
                (103, [5, 4, 2, 3, 1], 0),
            ],
        ),
    ],
)
def test_distance_ties_prefer_smaller_id_and_tied_votes_predict_up(spark, k, expected):
    rows = [(1, 10, 1), (2, 12, 0), (3, 12, 1), (4, 14, 0), (5, 20, 0)]
    train_df = create_small_df(spark, rows, "id long, open double, label int")
    query_df = create_small_df(
        spark, [(101, 11), (102, 13), (103, 19)], "id long, open double"
    )
    votes_df = knn_vote(knn_join(query_df, train_df, SearchSpec("id", k=k)))
    assert_rows(votes_df.select("id", "neighbors.neighbor_id", "prediction"), expected)


def assert_exact(spark, n_dims, k, keys):
    rng = np.random.default_rng(n_dims + k)
    train_rows, train_df = make_point_rows(spark, rng, 900, n_dims)
    query_rows, query_df = make_point_rows(spark, rng, 300, n_dims)
    index = build_index(
        train_df, SearchSpec("id", keys, train_df.columns[2:], k, carry=())
    )
    assert isinstance(index, LineIndex) == (n_dims == 1)
    expected = []
    for key, query_id, *point in query_rows:
        candidates = [
            (row[1], row[2:]) for row in train_rows if not keys or row[0] == key
        ]
        expected += (
            [(query_id, brute_force_knn(point, candidates, k))] if candidates else []
        )
    assert_rows(
        index.find(query_df, "id").select("id", "neighbors.neighbor_id"), expected
    )
    return index


@pytest.mark.parametrize(("size", "k"), [(1, 1), (1, 7), (3, 7)])
def test_small_groups_match_brute_force(spark, size, k):
    assert not assert_exact(spark, size, k, ["key"]).levels


@pytest.mark.parametrize(
    ("size", "k", "keys"),
    [(1, 1, []), (1, 7, ["key"]), (1, 40, []), (2, 7, []), (4, 70, ["key"])],
)
def test_groups_partitioned_into_cells_match_brute_force(
    spark, tiny_limits, size, k, keys
):
    index = assert_exact(spark, size, k, keys)
    assert len(index.levels) == 2
    cell_sizes_df = index.candidates.groupBy(*index.cell_keys).count()
    assert cell_sizes_df.agg(F.max("count")).first()[0] < 150 + 6 * k


@pytest.mark.parametrize("size", [1, 2])
def test_index_levels_too_large_to_broadcast_use_shuffle_join(
    spark, tiny_limits, monkeypatch, setting, size
):
    monkeypatch.setattr(cells, "MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not any(
        level.fits_broadcast for level in assert_exact(spark, size, 3, ["key"]).levels
    )


@pytest.mark.parametrize("size", [1, 2])
def test_self_join_with_many_duplicate_points_matches_brute_force(
    spark, tiny_limits, size
):
    rows, df = make_point_rows(spark, np.random.default_rng(5), 700, size)
    df = checkpoint(df)
    spec = SearchSpec("id", ["key"], df.columns[2:], k=3, carry=())
    neighbors_df = knn_join(df.filter("id >= 100"), df.filter("id < 600"), spec)
    expected = [
        (
            query_id,
            brute_force_knn(
                point, [(r[1], r[2:]) for r in rows if r[0] == key and r[1] < 600], 3
            ),
        )
        for key, query_id, *point in rows
        if query_id >= 100
    ]
    assert_rows(neighbors_df.select("id", "neighbors.neighbor_id"), expected)


@pytest.mark.parametrize("size", [1, 2])
def test_search_is_exact_for_values_too_large_for_nine_decimals(
    spark, tiny_limits, size
):
    points = (
        np.random.default_rng(6).integers(0, 60 // size, (400, size)) + 4e12
    ).tolist()
    features = [f"f{axis}" for axis in range(size)]
    schema = ", ".join(["id long", *[f"{name} double" for name in features]])
    df = create_small_df(
        spark, [(row_id, *point) for row_id, point in enumerate(points)], schema
    )
    neighbors_df = knn_join(df, df, SearchSpec("id", [], features, carry=()))
    expected = [
        (n, brute_force_knn(point, enumerate(points), 7))
        for n, point in enumerate(points)
    ]
    assert_rows(neighbors_df.select("id", "neighbors.neighbor_id"), expected)


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 900), st.integers(1, 5), st.integers(1, 9))
def test_search_within_cell_matches_brute_force(seed, count, n_dims, k):
    rng = np.random.default_rng(seed)
    queries = generate_edge_case_points(rng, 150, n_dims)
    points = generate_edge_case_points(rng, count, n_dims)
    indices, _ = geometry.find_nearest(queries, points, k)
    distances = np.floor(np.linalg.norm(queries[:, None] - points, axis=2) * 1e9 + 0.5)
    assert indices.tolist() == distances.argsort(axis=1, stable=True)[:, :k].tolist()


@pytest.mark.parametrize("rounded", [True, False])
@pytest.mark.parametrize(
    "arrange", [np.sort, np.flip, np.random.default_rng(3).permutation]
)
@pytest.mark.parametrize(("count", "k"), [(1, 1), (5, 3), (9, 9), (2000, 1), (2000, 7)])
def test_near_ties_produce_bounded_candidate_pairs_per_query(
    arrange, rounded, count, k
):
    points = 1 + arrange(np.arange(count))[:, None] * 2e-12
    queries = np.vstack([points, points + 3.3e-9, [[-5.0], [7.0]]])
    raw_distances = np.abs(queries - points.T)
    distances = np.floor(raw_distances * 1e9 + 0.5) if rounded else raw_distances
    indices, _ = geometry.find_nearest(queries, points, k, rounded)
    assert (indices == distances.argsort(axis=1, stable=True)[:, :k]).all()
    assert len(
        geometry._candidate_pairs_1d(queries, points, k, rounded)[0]
    ) <= 4 * k * len(queries)


def test_dense_cluster_of_near_ties_is_partitioned_into_cells(spark, tiny_limits):
    rng = np.random.default_rng(4)
    values = rng.permutation([*(1 + np.arange(800) * 2e-12), *rng.normal(size=100)])
    points = [(row_id, [value]) for row_id, value in enumerate(values.tolist())]
    df = create_small_df(
        spark, list(enumerate(values.tolist())), "id long, open double"
    )
    index = build_index(df, SearchSpec("id", carry=(), reach=0.1))
    assert (
        index.candidates.groupBy(*index.cell_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    expected = [
        (query_id, brute_force_knn(point, points, 7)) for query_id, point in points
    ]
    assert_rows(index.find(df, "id").select("id", "neighbors.neighbor_id"), expected)


def test_extreme_outlier_does_not_affect_other_neighbors():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.random((700, 3)), np.full((1, 3), 1e300)])
    indices, _ = geometry.find_nearest(points, points, 3)
    assert (
        indices[:-1].tolist()
        == geometry.find_nearest(points[:-1], points[:-1], 3)[0].tolist()
    )
    assert indices[-1, 0] == 700


def test_reduced_search_radius_keeps_high_recall_in_ten_dimensions(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 300)
    points = np.random.default_rng(0).normal(size=(8000, 10))
    features = [f"f{n}" for n in range(10)]
    schema = ", ".join(["id long", *[f"{name} double" for name in features]])
    df = create_small_df(
        spark, [(n, *point) for n, point in enumerate(points.tolist())], schema
    )
    spec = SearchSpec("id", [], features, carry=(), reach=0.6)
    neighbors_df = knn_join(df.filter("id < 300"), df.filter("id >= 300"), spec)
    hits = 0
    for query_id, distances in collect_rows(
        neighbors_df.select("id", "neighbors.distance")
    ):
        kth_distance = np.sort(np.linalg.norm(points[300:] - points[query_id], axis=1))[
            6
        ]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    assert hits / (300 * 7) > 0.93


def test_neighbors_come_from_strictly_earlier_dates(spark, tiny_limits):
    rng = np.random.default_rng(1)
    day_offsets = rng.choice([-30_000, -1, 0, 1, 2, 3, 64, 65, 5000], 250).tolist()
    rows = [
        (n, day(day_offsets[n]), p)
        for n, (p,) in enumerate(generate_edge_case_points(rng, 250, 1).tolist())
    ]
    bars_df = create_small_df(spark, rows, "id long, date date, open double")
    expected = [
        (
            query_id,
            brute_force_knn([price], [(n, [p]) for n, d, p in rows if d < date], 7),
        )
        for query_id, date, price in rows
        if date > day(-30_000)
    ]
    neighbors_df = knn_join_earlier(bars_df, SearchSpec("id", carry=()))
    assert_rows(neighbors_df.select("id", "neighbors.neighbor_id"), expected)


@pytest.mark.parametrize("period_rows", [40, 2_048])
def test_earlier_neighbors_are_independent_of_period_size(
    spark, monkeypatch, period_rows
):
    monkeypatch.setattr(periods, "PERIOD_ROWS", period_rows)
    rng = np.random.default_rng(3)
    keys = rng.choice(["long", "short"], 400, p=[0.93, 0.07]).tolist()
    day_offsets = np.where(rng.random(400) < 0.3, 20, rng.integers(0, 50, 400))
    open_prices = generate_edge_case_points(rng, 400, 1)[:, 0].tolist()
    rows = [
        *zip(keys, range(400), map(day, day_offsets), open_prices),
        ("single", 400, day(0), 0.5),
    ]
    expected = []
    for key, query_id, date, price in rows:
        if candidates := [
            (n, [p]) for other_key, n, d, p in rows if other_key == key and d < date
        ]:
            expected.append((query_id, brute_force_knn([price], candidates, 7)))
    rows_with_nulls = [
        (None, 401, day(0), 0.5),
        (None, 402, day(1), 0.5),
        ("short", 403, None, 0.5),
    ]
    bars_df = create_small_df(
        spark, rows + rows_with_nulls, "key string, id long, date date, open double"
    )
    neighbors_df = knn_join_earlier(bars_df, SearchSpec("id", ["key"], carry=()))
    assert_rows(neighbors_df.select("id", "neighbors.neighbor_id"), expected)


def test_short_history_search_uses_single_shuffle(spark, plans):
    rows = [(n % 3, n, day(n), float(n)) for n in range(300)]
    bars_df = create_small_df(spark, rows, "key long, id long, date date, open double")
    assert (
        len(
            collect_rows(knn_join_earlier(bars_df, SearchSpec("id", ["key"], carry=())))
        )
        == 297
    )
    assert (
        plans[-1].count("Exchange hashpartitioning") == 1
        and "Generate" not in plans[-1]
    )


def test_top_k_pairs_match_knn_join(spark):
    rng = np.random.default_rng(2)
    (_, candidates_df), (_, query_df) = (
        make_point_rows(spark, rng, count, 2) for count in (80, 20)
    )
    query_df = query_df.withColumnRenamed("id", "query")
    features = ["f0", "f1"]
    pairs_df = pair_distances(query_df, candidates_df, ["key"], "query", features)
    neighbors_df = knn_join(
        query_df,
        candidates_df,
        SearchSpec("id", ["key"], features, 3, carry=()),
        "query",
    )
    assert_rows(
        top_k_per_query(pairs_df, "query", "id", 3).select(
            "query", col("rank") - 1, "id"
        ),
        collect_rows(neighbors_df.select("query", posexplode("neighbors.neighbor_id"))),
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_pairs_per_partition_stay_bounded_with_many_queries(
    spark, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    query_df = spark.range(40_000).selectExpr(
        "id % 400 as key", "id as query", "1d as open"
    )
    candidates_df = spark.range(1_200).selectExpr("id % 400 as key", "id", "2d as open")
    pairs_df = pair_distances(query_df, candidates_df, ["key"], "query")
    partition_sizes = [
        size for _, size in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) <= 12_000


@pytest.mark.parametrize("job", [market_direction_accuracy, symbol_direction_accuracy])
def test_rejects_k_below_one(spark, odd_data, job):
    with pytest.raises(ValueError, match="k must be"):
        job(spark, odd_data, k=0)
