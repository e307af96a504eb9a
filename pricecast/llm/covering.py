"""Hamming-distance similarity join on 64-bit fingerprints, using covering-code anchor points.

Every word lies within the covering radius R of its home anchor. Replicating it to every anchor
within R + t co-locates it with all words at distance t or less (Afrati et al., 2012).

Over all 64 bits, a code with enough anchors to separate unrelated fingerprints would need
thousands of replicas of each. Instead, the anchors are the 2**26 codewords of the perfect Hamming
code of length 31 and radius 1, applied to a few 31-bit projections (views) of the fingerprint. The
views are chosen so that similar fingerprints are much closer in at least one. A distance of 4 bits
requires six views with t = 1, and 93 replicas on average. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, combinations_with_replacement
from operator import add, or_, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pricecast.operators.skew import broadcast_if_small, task_count

CODE_BITS = 31
# A fingerprint is split into bit fields of these widths; each view concatenates three of them.
FIELD_BITS = (11, 11, 11, 11, 10, 10)
MAX_DISTANCE = 6
CELL_ROWS = 8_192
TILE_ROWS = 32_768
SIZING_SAMPLES_PER_TILE = 512
BLOCK_PAIRS = 1 << 20


def find_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, root)`` edges that span each cluster of distinct, similar fingerprints.

    Anchors are hashed into cells sized for a single NumPy call. A cell with a hot anchor is split
    into parts, and each pair of parts forms a tile that runs as a separate task. Each tile returns
    a spanning forest, which has the same connectivity as all of its pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance!r}"
        )
    views, threshold = build_covering_projections(max_distance)
    flip_masks = flip_masks_by_syndrome(1 + threshold)
    num_replicas = (
        fingerprints.count() * len(views) * sum(map(len, flip_masks)) / len(flip_masks)
    )
    num_cells = math.ceil(num_replicas / CELL_ROWS) or 1

    def replicate(df: DataFrame) -> DataFrame:
        anchored_df = _assign_anchors(df, views, flip_masks)
        return anchored_df.withColumn("cell", pmod(xxhash64("anchor"), lit(num_cells)))

    # Sampling only determines which cells are split; every fingerprint is still compared.
    step = max(1, TILE_ROWS // SIZING_SAMPLES_PER_TILE)
    sample = replicate(fingerprints.filter(xxhash64("fingerprint") % step == 0))
    cell_sizes = sample.groupBy("cell").agg(
        ceil(count("*") * step / TILE_ROWS).alias("parts")
    )
    num_parts = coalesce("parts", lit(1))
    part_id = pmod(F.hash("fingerprint"), num_parts)
    tiles = (
        replicate(
            fingerprints.repartition(
                task_count(fingerprints.sparkSession), "fingerprint"
            )
        )
        .join(broadcast_if_small(cell_sizes.filter("parts > 1")), "cell", "left")
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "tile", least(part_id, "other") * num_parts + greatest(part_id, "other")
        )
        .select("cell", "tile", "anchor", "is_home", "fingerprint")
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _spanning_forest(tile, max_distance), "node long, root long"
    )


def build_covering_projections(max_distance: int) -> tuple[list[tuple[int, ...]], int]:
    """Return the smallest covering set of views and its distance threshold.

    Any pair within ``max_distance`` is within the threshold in at least one of the views.
    """
    fields = range(len(FIELD_BITS))
    views = list(combinations(fields, 3))
    errors = list(combinations_with_replacement(fields, max_distance))
    distances = {
        view: [sum(field in view for field in error) for error in errors]
        for view in views
    }
    threshold = max(map(min, zip(*distances.values(), strict=True)))
    coverage = {
        view: sum(
            1 << i
            for i, distance in enumerate(distances[view])
            if distance <= threshold
        )
        for view in views
    }
    subsets = (
        subset for size in range(len(views)) for subset in combinations(views, size + 1)
    )
    full_mask = (1 << len(errors)) - 1
    best = next(
        subset
        for subset in subsets
        if reduce(or_, map(coverage.get, subset)) == full_mask
    )
    return list(best), threshold


def flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks from a word to anchors within ``radius``, home first."""
    masks = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _assign_anchors(
    fingerprints: DataFrame, views: list[tuple[int, ...]], flip_masks: list[list[int]]
) -> DataFrame:
    words = fingerprints.select(
        "fingerprint",
        posexplode(array(*map(_project_fingerprint, views))).alias("view", "word"),
    )
    masks = from_json(lit(str(flip_masks)), "array<array<long>>")
    replicas = words.select(
        "*", posexplode(masks[_syndrome(col("word"))]).alias("rank", "flip")
    )
    codeword = col("word").bitwiseXOR(col("flip"))
    return replicas.select(
        (shiftleft(col("view").cast("long"), CODE_BITS) + codeword).alias("anchor"),
        (col("rank") == 0).alias("is_home"),
        "fingerprint",
    )


def _project_fingerprint(fields: tuple[int, ...]) -> Column:
    offsets = list(accumulate(FIELD_BITS, initial=0))
    word = lit(0).cast("long")
    for field in fields:
        bits = shiftrightunsigned("fingerprint", offsets[field]).bitwiseAND(
            (1 << FIELD_BITS[field]) - 1
        )
        word = shiftleft(word, FIELD_BITS[field]) + bits
    return word.bitwiseAND((1 << CODE_BITS) - 1)


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based set bit positions; 0 for an anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(CODE_BITS.bit_length())
    ]
    parities = (bit_count(word.bitwiseAND(mask)).bitwiseAND(1) for mask in parity_masks)
    return reduce(add, (shiftleft(parity, i) for i, parity in enumerate(parities)))


def _spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    tile = tile.sort_by([("anchor", "ascending"), ("is_home", "descending")])
    nodes, row_to_node = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _iter_similar_pairs(tile, max_distance):
        roots = _union_components(roots, row_to_node[left], row_to_node[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _iter_similar_pairs(
    tile: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of similar row pairs, comparing each anchor's home rows with all its rows."""
    bits = tile["fingerprint"].to_numpy().view(np.uint64)
    _, starts, sizes = np.unique(
        tile["anchor"].to_numpy(), return_index=True, return_counts=True
    )
    home_counts = np.add.reduceat(tile["is_home"].to_numpy().astype(np.int64), starts)
    for start, size, num_home in np.stack([starts, sizes, home_counts], 1)[
        (home_counts > 0) & (sizes > 1)
    ].tolist():
        step = max(1, BLOCK_PAIRS // size)
        for i in range(start, start + num_home, step):
            block = (
                bits[i : min(i + step, start + num_home), None]
                ^ bits[start : start + size]
            )
            left, right = np.nonzero(np.bitwise_count(block) <= max_distance)
            if len(left) > len(block):
                yield left + i, right + start


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and map each node to its component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
