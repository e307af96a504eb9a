"""Mergeable quantile sketches stored as tables of logarithmic bins (DDSketch, Masson et al., 2019).

A sketch consists of one group's ``(bin, count)`` rows. Merging sums the counts, so it is lossless
and order-independent, whether the sketches come from partitions, sources or earlier runs. Quantile
estimates are within ``RELATIVE_ERROR`` of the true value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

from pricecast.operators.ordering import unbounded_window

RELATIVE_ERROR = 0.005
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-negative column per group. Nulls are skipped, and zeros go to the null bin."""
    bin_index = ceil(log(value_col) / math.log(_GROWTH)).alias("bin")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bin_index).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one quantile column per entry in ``levels``."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    bin_value = F.pow(lit(_GROWTH), "bin") * 2 / (1 + _GROWTH)
    ranked = sketches.withColumns(
        {
            "value": coalesce(bin_value, lit(0.0)),
            "rank": F.sum("count").over(bin_window),
            "n": F.sum("count").over(unbounded_window(bin_window)),
        }
    )
    return ranked.groupBy(*keys, "n").agg(
        *(
            F.min(when(col("rank") >= level * col("n"), col("value"))).alias(name)
            for name, level in levels.items()
        )
    )
