"""Nearest-neighbour search on multiple features, or on one feature with dense ties.

Cells are the leaves of a binary space partitioning tree. A query first searches its own cell,
which bounds the distance to its k-th neighbour. Other cells are searched only if that radius
crosses a splitting plane.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pricecast.functions.arrays import optimization_barrier
from pricecast.operators.matrices import to_matrix
from pricecast.operators.neighbors import geometry
from pricecast.operators.neighbors.cells import (
    CELL,
    DISTANCE_TOLERANCE,
    CellIndex,
    IndexLevel,
    SearchSpec,
)
from pricecast.operators.ordering import first_per_group
from pricecast.operators.skew import SALT, task_count
from pricecast.sources.workspace import checkpoint


class SpatialIndex(CellIndex):
    def find(self, queries_df: DataFrame, query_id: str) -> DataFrame:
        assigned_df = self._descend(
            self._at_root(queries_df, query_id), query_id, lit(0.0)
        )
        neighbors_df = self._search_cells(assigned_df, query_id)
        if self.levels:
            neighbors_df = checkpoint(neighbors_df)
            query_keys = [*self.search.keys, query_id]
            merged = F.slice(
                sort_array(concat("neighbors", "_further")), 1, self.search.k
            )
            cross_cell_df = self._search_further(neighbors_df, query_id)
            # Force a sort-merge join: Spark cannot estimate this side's size and might broadcast it.
            neighbors_df = neighbors_df.join(
                cross_cell_df.hint("merge"), query_keys, "left"
            )
            neighbors_df = neighbors_df.withColumn(
                "neighbors", optimization_barrier(coalesce(merged, "neighbors"))
            )
        return neighbors_df.filter(size("neighbors") > 0).select(
            *queries_df.columns, "neighbors"
        )

    def _search_further(self, neighbors_df: DataFrame, query_id: str) -> DataFrame:
        """Return ``_further``, each query's nearest candidates in other cells within its radius."""
        query_keys = [*self.search.keys, query_id]
        k = self.search.k
        tolerance = DISTANCE_TOLERANCE + geometry.RELATIVE_ERROR * array_max(
            transform("_point", F.abs)
        )
        radius = coalesce(
            get("neighbors", k - 1)["distance"] + tolerance, lit(math.inf)
        )
        radius_queries_df = self._at_root(
            neighbors_df.withColumnRenamed(CELL, "_home"), query_id
        ).select(*query_keys, CELL, "_point", "_home", radius.alias("_radius"))
        probes_df = self._descend(
            radius_queries_df, query_id, col("_radius") * self.search.reach
        )
        return (
            self._search_cells(probes_df.filter(col(CELL) != col("_home")), query_id)
            .select(*query_keys, "_radius", explode("neighbors").alias("_neighbor"))
            .filter(col("_neighbor.distance") <= col("_radius"))
            .transform(first_per_group, query_keys, ["_neighbor"], k)
            .groupBy(*query_keys)
            .agg(collect_list("_neighbor").alias("_further"))
        )

    def _search_cells(self, queries_df: DataFrame, query_id: str) -> DataFrame:
        """Add each query's ``neighbors`` within its assigned cell."""
        queries_df, candidates_df = self._salted(
            queries_df, self._candidates_for(queries_df), query_id
        )
        neighbor_type = StructType([StructField("distance", DoubleType())])
        for name in self.described:
            neighbor_type.add(name, candidates_df.schema[name].dataType)
        schema = queries_df.schema.toNullable().add(
            "neighbors", ArrayType(neighbor_type)
        )
        partition_keys = [*self.cell_keys, SALT]
        neighbor_cols = self.described
        spec = self.search

        def group_by_cell(df: DataFrame) -> GroupedData:
            # toDF assigns new column ids, which a self-cogroup needs to avoid ambiguous references.
            aliased_df = df.toDF(*df.columns)
            return aliased_df.repartition(
                task_count(df.sparkSession), *partition_keys
            ).groupBy(*partition_keys)

        def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _append_neighbors(queries, candidates, neighbor_cols, spec)

        # Both sides of a group are bounded: the candidates by cell splits, the queries by salting.
        cogrouped = group_by_cell(queries_df).cogroup(group_by_cell(candidates_df))
        return cogrouped.applyInArrow(search_cell, schema).drop(SALT)

    def _descend(self, df: DataFrame, id_col: str, radius: Column) -> DataFrame:
        for level in self.levels:
            df = self._descend_level(df, level, id_col, radius)
        return df

    def _descend_level(
        self, df: DataFrame, level: IndexLevel, id_col: str, radius: Column
    ) -> DataFrame:
        """Replicate each row to every leaf that may hold a point within ``radius`` of it."""
        n_features = len(self.search.features)
        depth = _tree_depth(level.fanout)
        node, margin = col("_node"), col("_margin")
        plane = get("_guide", node - 1)
        signed_distance = sum(
            (plane[axis] * x for axis, x in enumerate(self._coordinates())),
            -plane[n_features],
        )
        children = (
            when(margin.isNull(), array(node))
            .when(margin <= -radius, array(2 * node))
            .when(margin > radius, array(2 * node + 1))
            .otherwise(array(2 * node, 2 * node + 1))
        )
        traversal_df = self._with_guide(df, level, id_col).withColumn("_node", lit(1))
        for _ in range(depth):
            traversal_df = traversal_df.withColumn(
                "_margin", signed_distance
            ).withColumn("_node", explode(children))
        return traversal_df.withColumn(
            CELL, col(CELL) * 2 ** (depth + 1) + node
        ).select(*df.columns)

    def _coordinates(self) -> list[Column]:
        return [col("_point")[axis] for axis in range(len(self.search.features))]

    def _point(self) -> Column:
        return array(*self.search.features).cast("array<double>")

    def _guide(self, sample: Column, fanout: int) -> Column:
        samples_per_leaf = self.samples_per_cell

        @arrow_udf("array<array<double>>")
        def build_planes(samples: pa.Array) -> pa.Array:
            trees = []
            for points in (to_matrix(sample.values) for sample in samples):
                depth = _tree_depth(
                    min(fanout, math.ceil(len(points) / samples_per_leaf))
                )
                trees.append(geometry.cutting_planes(points, depth).tolist())
            return pa.array(trees, pa.list_(pa.list_(pa.float64())))

        return build_planes(sample)

    def _place_candidates(
        self, candidates_df: DataFrame, level: IndexLevel
    ) -> DataFrame:
        return self._descend_level(candidates_df, level, "neighbor_id", lit(0.0))


def _tree_depth(n_leaves: int) -> int:
    return (n_leaves - 1).bit_length()


def _append_neighbors(
    queries: pa.Table, candidates: pa.Table, neighbor_cols: list[str], spec: SearchSpec
) -> pa.Table:
    candidates = candidates.sort_by("neighbor_id")
    neighbor_idx, distances = np.empty((len(queries), 0), int), np.empty(0)
    if len(queries) and len(candidates):
        points = [
            to_matrix(table["_point"].combine_chunks())
            for table in (queries, candidates)
        ]
        neighbor_idx, distances = geometry.find_nearest(*points, spec.k, spec.rounded)
    field_arrays = [
        candidates[name].combine_chunks().take(neighbor_idx.ravel())
        for name in neighbor_cols
    ]
    neighbor_structs = pa.StructArray.from_arrays(
        [distances.ravel(), *field_arrays], ["distance", *neighbor_cols]
    )
    offsets = np.arange(len(queries) + 1, dtype=np.int32) * neighbor_idx.shape[1]
    return queries.append_column(
        "neighbors", pa.ListArray.from_arrays(offsets, neighbor_structs)
    )
