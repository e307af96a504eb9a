"""Exact neighbours by one feature, with built-in functions only.

A cell is an interval of values, and candidates near a border are copied across it, so a query's
own cell holds all its neighbours. Within the cell, the distinct values are put in order. Each is
searched once for all its queries, among the k candidates on either side and their ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pricecast.functions.arrays import optimization_barrier
from pricecast.functions.prices import feature_distance
from pricecast.operators.neighbors.cells import (
    CELL,
    DISTANCE_TOLERANCE,
    CellIndex,
    IndexLevel,
    SearchSpec,
)
from pricecast.operators.skew import SALT, task_count

CHUNK_RANKS = 32
# About this many distinct values that may all tie are a crowd; one in CROWD_STEP is looked at.
DENSE_TIE_THRESHOLD = 256
DENSE_TIE_STEP = 32


def has_dense_ties(train: DataFrame, search: SearchSpec) -> bool:
    """Whether so many distinct values of a group may tie that measuring them all would be slow."""
    value = col(search.features[0]).cast("double")
    band = (value - value % DISTANCE_TOLERANCE).alias("_band")
    sample = train.select(*search.keys, band, xxhash64(value).alias("_hash"))
    # Each value sets one of 64 bits, so its copies count once without a shuffle of their own.
    seen = expr("bit_count(bit_or(shiftleft(1L, int(shiftrightunsigned(_hash, 58)))))")
    bands = sample.filter(col("_hash") % DENSE_TIE_STEP == 0).groupBy(
        *search.keys, "_band"
    )
    crowds = bands.agg(seen.alias("_seen")).filter(
        col("_seen") * DENSE_TIE_STEP >= DENSE_TIE_THRESHOLD
    )
    return not crowds.isEmpty()


class LineIndex(CellIndex):
    def find(self, queries: DataFrame, query_id: str) -> DataFrame:
        placed = self._at_root(queries, query_id)
        for level in self.levels:
            home = _child_cell(level, lambda border: border["at"] <= col("_point"))
            placed = (
                self._with_guide(placed, level, query_id)
                .withColumn(CELL, home)
                .drop("_guide")
            )
        candidates = self._candidates_for(placed)
        placed, candidates = self._salted(placed, candidates, query_id)

        cell = [*self.cell_keys, SALT]
        rounded = self.search.rounded
        together = (
            placed.select(*cell, "_point", struct(*queries.columns).alias("_query"))
            .unionByName(candidates, allowMissingColumns=True)
            .repartition(task_count(queries.sparkSession), *cell)
        )

        def measured(candidate: Column) -> Column:
            distance = feature_distance([col("_point")], [candidate["_point"]], rounded)
            fields = [candidate[name].alias(name) for name in self.described]
            return struct(distance.alias("distance"), *fields)

        nearest = F.slice(sort_array(transform("_band", measured)), 1, self.search.k)
        return (
            together.transform(self._spots, cell)
            .transform(self._beside_candidates, cell)
            .transform(self._with_band)
            .select("_queries", optimization_barrier(nearest).alias("neighbors"))
            .select(inline("_queries"), "neighbors")
        )

    def _spots(self, together: DataFrame, cell: list[str]) -> DataFrame:
        """One row per distinct value, with its ``_queries`` and its first k ``_candidates``.

        ``_rank`` counts the candidates up to that value. Those that may tie with it are at the
        positions from ``_ties_from`` up to, but without, ``_ties_to``.
        """
        in_cell = ", ".join(f"`{name}`" for name in cell)

        def candidates_up_to(bound: str) -> Column:
            # In SQL, because the Python API takes only whole numbers as the bounds of a range.
            frame = f"ORDER BY _point RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}"
            total = expr(
                f"sum(size(_candidates)) OVER (PARTITION BY {in_cell} {frame})"
            )
            return zeroifnull(total).cast("int")

        # A value may be so large that taking off the slack leaves it unchanged; hence ``below``.
        rank = candidates_up_to("CURRENT ROW")
        below = rank - F.size("_candidates")
        # Both lists are bounded: the candidates by the cell, the queries by the salt.
        candidates = collect_list(when(col("_query").isNull(), struct(*self.described)))
        return (
            together.groupBy(*cell, "_point")
            .agg(
                F.slice(sort_array(candidates), 1, self.search.k).alias("_candidates"),
                collect_list("_query").alias("_queries"),
            )
            .withColumns(
                {
                    "_rank": rank,
                    "_ties_from": least(
                        candidates_up_to(f"{DISTANCE_TOLERANCE} PRECEDING"), below
                    ),
                    "_ties_to": candidates_up_to(f"{DISTANCE_TOLERANCE} FOLLOWING"),
                }
            )
        )

    def _beside_candidates(self, spots: DataFrame, cell: list[str]) -> DataFrame:
        """The spots with queries, and ``_near``, a sorted stretch that has all their neighbours.

        Ranks are cut into chunks, and a candidate joins every chunk that it is within k ranks of.
        """
        k = self.search.k
        size = max(CHUNK_RANKS, 2 * k)
        first = f"greatest(_ties_from - {k - 1}, 0)"
        last = f"(_ties_to + {k - 1})"
        chunks = expr(f"sequence({first} div {size}, {last} div {size})")

        def located(candidate: Column) -> Column:
            fields = [candidate[name].alias(name) for name in self.described]
            return struct("_point", *fields, "_rank", "_ties_from", "_ties_to")

        asks_here = (F.size("_queries") > 0) & expr(f"_chunk = _rank div {size}")
        return (
            spots.withColumn("_candidates", transform("_candidates", located))
            .withColumn("_chunk", explode(chunks))
            .withColumn(
                "_asking", when(asks_here, struct("_queries", "_point", "_rank"))
            )
            .groupBy(*cell, "_chunk")
            .agg(
                sort_array(flatten(collect_list("_candidates"))).alias("_near"),
                collect_list("_asking").alias("_asking"),
            )
            .filter(F.size("_near") > 0)
            .select("_near", inline("_asking"))
        )

    def _with_band(self, spots: DataFrame) -> DataFrame:
        """Narrow ``_near`` to ``_band``: the k nearest and all that may tie with them."""
        k = self.search.k
        point = col("_point")
        size = F.size("_near")
        skipped = element_at("_near", -1)["_rank"] - size

        # The nearest k are consecutive. A binary search moves that run up for as long as the
        # candidate that it loses is farther away than the one that it gains.
        def advance(start: Column, stride: Column) -> Column:
            lost, gained = (
                get("_near", start + stride + at)["_point"] for at in (-1, k - 1)
            )
            return when(point - lost > gained - point, start + stride).otherwise(start)

        strides = lit([2**power for power in reversed(range(k.bit_length()))])
        lowest = greatest(col("_rank") - skipped - k, lit(0))
        low = get("_near", greatest(col("_start") - 1, lit(0)))["_ties_from"]
        high = get("_near", least(col("_start") + k, size - 1))["_ties_to"]
        first = greatest(low, skipped)
        return spots.withColumn("_start", aggregate(strides, lowest, advance)).select(
            "_queries",
            "_point",
            F.slice("_near", first - skipped + 1, high - first).alias("_band"),
        )

    def _coordinates(self) -> list[Column]:
        return [col("_point")]

    def _point(self) -> Column:
        return col(self.search.features[0]).cast("double")

    def _guide(self, sample: Column, fanout: int) -> Column:
        """The borders between a cell's parts. Sampled points are candidates too, so nothing more
        than k of them away from a border, below ``low`` or above ``high``, is needed across it.
        """
        step, k = self.samples_per_cell, self.search.k

        def border(place: Column) -> Column:
            return struct(
                get(sample, place).alias("at"),
                coalesce(
                    get(sample, place - k) - DISTANCE_TOLERANCE, lit(-math.inf)
                ).alias("low"),
                coalesce(
                    get(sample, place + k - 1) + DISTANCE_TOLERANCE, lit(math.inf)
                ).alias("high"),
            )

        last = least(F.size(sample) - 1, lit(step * (fanout - 1)))
        return transform(sequence(lit(step), last, lit(step)), border)

    def _place_candidates(self, candidates: DataFrame, level: IndexLevel) -> DataFrame:
        first = _child_cell(level, lambda border: border["high"] < col("_point"))
        last = _child_cell(level, lambda border: border["low"] <= col("_point"))
        guided = self._with_guide(candidates, level, "neighbor_id")
        return guided.withColumn(CELL, explode(sequence(first, last))).drop("_guide")


def _child_cell(level: IndexLevel, is_passed: Callable[[Column], Column]) -> Column:
    """The part of its cell that a row reaches by passing the borders that meet the condition."""
    passed = coalesce(array_size(F.filter("_guide", is_passed)), lit(0))
    return col(CELL) * level.fanout + passed
