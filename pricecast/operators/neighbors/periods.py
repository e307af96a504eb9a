"""Split each group's history into task-sized periods and search them for earlier neighbours."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dense_rank, floor, lit, struct

from pricecast.operators.neighbors.cells import SearchSpec
from pricecast.operators.neighbors.geometry import find_nearest_earlier
from pricecast.operators.ordering import unbounded_window
from pricecast.operators.skew import task_count

PERIOD_ROWS = 2_048


def split_long_histories(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each date a ``_period`` from 0 to its group's ``_last_period``, returning only the
    groups with more than ``PERIOD_ROWS`` rows.

    A date with more than ``PERIOD_ROWS`` rows gets its own period and is flagged ``_alone``.
    Other periods have fewer than twice that many rows.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    row_count = col("count")
    period_cols = {
        "_stretch": floor(
            (F.sum(row_count).over(date_window) - row_count) / PERIOD_ROWS
        ),
        "_alone": row_count > PERIOD_ROWS,
        "_long": F.sum(row_count).over(unbounded_window(date_window)) > PERIOD_ROWS,
    }
    dates_df = (
        df.groupBy(*keys, "date").count().withColumns(period_cols).filter("_long")
    )
    period_window = Window.partitionBy(*keys).orderBy("_stretch", "_alone")
    last_period = (
        F.max("_period").over(unbounded_window(period_window)).alias("_last_period")
    )
    periods_df = dates_df.withColumn("_period", dense_rank().over(period_window) - 1)
    return periods_df.select(*keys, "date", "_alone", "_period", last_period)


def search_within_periods(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Add ``neighbors`` from earlier dates in the same ``_period``, dropping rows that have none."""
    period_keys = [*spec.keys, "_period"]
    neighbor_cols = {
        "neighbor_id": spec.id_col,
        **{f"neighbor_{c}": c for c in spec.carry},
    }
    fields = [col(source).alias(alias) for alias, source in neighbor_cols.items()]
    placeholder = array(struct(lit(0.0).alias("distance"), *fields))
    schema = df.withColumn("neighbors", placeholder).schema.toNullable()

    def search_period(table: pa.Table) -> pa.Table:
        table = table.sort_by(spec.id_col)
        points = np.column_stack([table[name].to_numpy() for name in spec.features])
        _, days = np.unique(table["date"].to_numpy(), return_inverse=True)
        counts, neighbor_idx, distances = find_nearest_earlier(
            points.astype(float), days, spec.k, spec.rounded
        )
        field_arrays = [
            table[name].take(neighbor_idx).combine_chunks()
            for name in neighbor_cols.values()
        ]
        neighbor_structs = pa.StructArray.from_arrays(
            [distances, *field_arrays], ["distance", *neighbor_cols]
        )
        neighbors = pa.ListArray.from_arrays(
            np.r_[0, counts.cumsum()].astype(np.int32), neighbor_structs
        )
        return table.append_column("neighbors", neighbors).filter(counts > 0)

    partitioned_df = df.repartition(task_count(df.sparkSession), *period_keys)
    return (
        partitioned_df.groupBy(*period_keys)
        .applyInArrow(search_period, schema)
        .drop("_period")
    )
