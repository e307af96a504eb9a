"""NumPy kernels for the nearest-neighbour search of one cell within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pricecast.functions.prices import DECIMALS
from pricecast.operators.neighbors.cells import DISTANCE_TOLERANCE

TILE_QUERIES = 128
SEED_POINTS = 512
# Conservative bound on the relative floating-point error of a rotation or a matrix product.
RELATIVE_ERROR = 1e-13


def cutting_planes(points: np.ndarray, depth: int) -> np.ndarray:
    """Build a tree of ``depth`` levels, splitting each node at the median of its principal axis.

    Row ``n - 1`` holds the unit normal and offset of node ``n``'s plane. Points on or below the
    plane belong to node ``2n``, the others to node ``2n + 1``.
    """
    planes = np.zeros((2**depth - 1, points.shape[1] + 1))
    points_by_node = [points]
    for node, plane in enumerate(planes):
        node_points = points_by_node[node]
        if len(node_points):
            plane[:-1] = _principal_axes(node_points)[:, -1]
            plane[-1] = np.median(node_points @ plane[:-1])
        is_below = node_points @ plane[:-1] <= plane[-1]
        points_by_node += [node_points[is_below], node_points[~is_below]]
    return planes


def find_nearest(
    queries: np.ndarray, points: np.ndarray, k: int, rounded: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's k nearest points, breaking ties by lowest index."""
    retained_idx = _limit_duplicate_points(points, k)
    points = points[retained_idx]
    k = min(k, len(retained_idx))
    with np.errstate(over="ignore", invalid="ignore"):
        if points.shape[1] == 1:
            query_idx, point_idx = _candidate_pairs_1d(queries, points, k, rounded)
        else:
            query_idx, point_idx = np.concatenate(
                list(_iter_candidate_pairs(queries, points, k)), axis=1
            )
        distances = _euclidean_norms(queries[query_idx] - points[point_idx], rounded)
    order = np.lexsort((distances, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], np.arange(len(queries)))[:, None]
        + np.arange(k)
    ]
    return retained_idx[point_idx[top_k]], distances[top_k]


def find_nearest_earlier(
    points: np.ndarray, days: np.ndarray, k: int, rounded: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's k nearest neighbours from earlier days, breaking ties by lowest index.

    Returns the neighbour count per point, and flat index and distance arrays ordered by point.
    """
    day_order, tile_results = np.argsort(days), []
    for tile in np.split(day_order, range(TILE_QUERIES, len(days), TILE_QUERIES)):
        candidate_idx = np.flatnonzero(days <= days[tile[-1]])
        with np.errstate(over="ignore", invalid="ignore"):
            tile_distances = _euclidean_norms(
                points[tile, None] - points[candidate_idx], rounded
            )
        is_earlier = days[candidate_idx] < days[tile, None]
        tile_distances[~is_earlier] = np.inf
        kth_idx = min(k, len(candidate_idx)) - 1
        kth_distance = np.partition(tile_distances, kth_idx)[:, kth_idx, None]
        ties = is_earlier & (tile_distances == kth_distance)
        query_idx, point_idx = np.nonzero(
            (tile_distances < kth_distance) | ties & (ties.cumsum(1, np.int32) <= k)
        )
        tile_results.append(
            (
                tile[query_idx],
                candidate_idx[point_idx],
                tile_distances[query_idx, point_idx],
            )
        )
    query_idx, point_idx, distances = map(np.concatenate, zip(*tile_results))
    order = np.lexsort((distances, query_idx))
    counts = np.bincount(query_idx, minlength=len(days))
    top_k = order[np.arange(len(order)) - (counts.cumsum() - counts).repeat(counts) < k]
    return np.minimum(counts, k), point_idx[top_k], distances[top_k]


def _euclidean_norms(deltas: np.ndarray, rounded: bool) -> np.ndarray:
    """Compute Euclidean norms along the last axis, matching ``feature_distance``."""
    norms = (
        np.abs(deltas[..., 0])
        if deltas.shape[-1] == 1
        else np.sqrt(np.square(deltas).sum(axis=-1))
    )
    scale = 10.0**DECIMALS
    return (
        np.where(norms < 1e9, np.floor(norms * scale + 0.5) / scale, norms)
        if rounded
        else norms
    )


def _limit_duplicate_points(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first k occurrences of each distinct point."""
    order = np.lexsort(points.T)
    keep_mask = np.ones(len(points), bool)
    keep_mask[order[k:]] = (points[order[k:]] != points[order[:-k]]).any(axis=1)
    return np.flatnonzero(keep_mask)


def _candidate_pairs_1d(
    queries: np.ndarray, points: np.ndarray, k: int, rounded: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most 4k index pairs per query that include its neighbours, regardless of ties.

    Points closer than the k-th distance are among the k on either side of the query. Tied points
    are selected from the k lowest indices within that distance, found with a sparse-table range
    query over two overlapping power-of-two spans.
    """
    order = np.argsort(points[:, 0])
    sorted_points = points[order]
    n_points = len(points)
    insertion_idx = sorted_points[:, 0].searchsorted(queries[:, 0])
    width = min(2 * k, n_points)
    window_idx = (insertion_idx - k).clip(0, n_points - width)[:, None] + np.arange(
        width
    )
    radius = np.partition(
        _euclidean_norms(queries[:, None] - sorted_points[window_idx], rounded), k - 1
    )[:, k - 1]

    def is_within_radius(indices: np.ndarray) -> np.ndarray:
        deltas = queries - sorted_points.take(indices, axis=0, mode="clip")
        return (
            (indices >= 0)
            & (indices < n_points)
            & (_euclidean_norms(deltas, rounded) <= radius)
        )

    first = end = insertion_idx
    for stride in 2 ** np.arange(n_points.bit_length())[::-1]:
        first = first - stride * is_within_radius(first - stride)
        end = end + stride * is_within_radius(end + stride - 1)

    offsets = np.arange(len(queries))[:, None] * n_points
    pairs, lowest_idx, span = [offsets + order[window_idx]], order[:, None], 1
    while span <= (end - first).max():
        matches_span = (end - first) // span == 1
        pairs += [
            offsets[matches_span] + lowest_idx[start[matches_span]]
            for start in (first, end - span)
        ]
        lowest_idx, span = (
            np.sort(np.hstack([lowest_idx[:-span], lowest_idx[span:]]))[:, :k],
            2 * span,
        )
    encoded_pairs = np.sort(np.concatenate(pairs, axis=None))
    return np.divmod(encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], n_points)


def _iter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield index pairs that cover every query's k nearest points, including ties.

    Queries are processed in compact tiles. Seed points near a tile bound the search radius, and
    points farther than that from the tile's bounding box are pruned. Comparisons are written as
    ``~(a > b)`` so that a pair whose arithmetic overflows is kept.
    """
    axes = _principal_axes(points)
    queries = queries @ axes
    points = axes.T @ points.T
    seed_count = max(SEED_POINTS, k)
    for tile in _split_into_tiles(queries, np.arange(len(queries))):
        tile_queries = queries[tile]
        candidate_idx = np.arange(points.shape[1])
        if len(candidate_idx) > 2 * seed_count:
            box_sq_distances = np.zeros(len(candidate_idx))
            for coords, low, high in zip(
                points, tile_queries.min(axis=0), tile_queries.max(axis=0)
            ):
                box_sq_distances += np.square(coords - coords.clip(low, high))
            seeds = box_sq_distances.argpartition(seed_count)[:seed_count]
            candidate_idx = np.flatnonzero(
                ~(
                    box_sq_distances
                    > _squared_distances_and_bounds(tile_queries, points[:, seeds], k)[
                        1
                    ].max()
                )
            )
        sq_distances, bounds = _squared_distances_and_bounds(
            tile_queries, points.take(candidate_idx, axis=1), k
        )
        rows, columns = np.divmod(np.flatnonzero(~(sq_distances > bounds)), len(tile))
        yield np.stack([tile[columns], candidate_idx[rows]])


def _squared_distances_and_bounds(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances, computed with one matrix product, and an upper bound on each
    query's k-th squared distance that allows for floating-point error and ties."""
    tolerance = DISTANCE_TOLERANCE + RELATIVE_ERROR * np.abs(queries).max()
    queries, points = queries - queries[0], points - queries[0][:, None]
    sq_norms = np.square(queries).sum(axis=1)
    augmented_points = np.vstack(
        [points, np.ones(points.shape[1]), np.einsum("ij,ij->j", points, points)]
    )
    sq_distances = augmented_points.T @ np.vstack(
        [-2 * queries.T, sq_norms, np.ones(len(queries))]
    )

    # With many groups, the k-th smallest group minimum is almost as tight as the exact k-th value.
    n_groups = min(8 * k, len(sq_distances))
    minima = (
        sq_distances[len(sq_distances) % n_groups :]
        .reshape(-1, n_groups, len(queries))
        .min(axis=0)
    )
    kth_minimum = np.abs(np.partition(minima, k - 1, axis=0)[k - 1])
    return sq_distances, np.square(
        np.sqrt(kth_minimum + RELATIVE_ERROR * (kth_minimum + sq_norms)) + tolerance
    )


def _split_into_tiles(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    if len(indices) <= TILE_QUERIES:
        yield indices
        return
    subset = points[indices]
    midpoint = len(indices) // 2
    indices = indices[subset[:, np.ptp(subset, axis=0).argmax()].argpartition(midpoint)]
    yield from _split_into_tiles(points, indices[:midpoint])
    yield from _split_into_tiles(points, indices[midpoint:])


def _principal_axes(points: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns, ordered by increasing variance.

    Prices are correlated, so bounding boxes are tight only in this basis.
    """
    normalized = points / (np.abs(points).max() or 1.0)
    centered = normalized - normalized.mean(axis=0)
    return np.linalg.eigh(centered.T @ centered).eigenvectors
