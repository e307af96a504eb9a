"""Majority-vote kNN predictions and their evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, explode, lit, size

from pricecast.functions.arrays import optimization_barrier
from pricecast.functions.metrics import accuracy_metrics


def neighbor_labels() -> Column:
    return col("neighbors.neighbor_label")


def up_votes(labels: Column) -> Column:
    return size(array_remove(labels, 0))


def majority_vote(labels: Column) -> Column:
    """Return the unweighted majority vote of an array of labels; a tie predicts up."""
    return (2 * up_votes(labels) >= size(labels)).cast("int")


def knn_vote(found: DataFrame) -> DataFrame:
    """Add ``n_up``, ``n_down`` and ``prediction`` to the result of a kNN join."""
    labels = neighbor_labels()
    return found.withColumns(
        {
            "n_up": up_votes(labels),
            "n_down": size(labels) - up_votes(labels),
            "prediction": majority_vote(labels),
        }
    )


def votes_by_k(found: DataFrame, k_values: Iterable[int], *columns: str) -> DataFrame:
    """Return one row per query and ``k`` with the ``prediction`` from its k nearest neighbours."""
    return (
        found.select(*columns, optimization_barrier(neighbor_labels()).alias("_labels"))
        .withColumn("k", explode(lit(sorted(k_values))))
        .select(
            *columns,
            "k",
            majority_vote(F.slice("_labels", 1, col("k"))).alias("prediction"),
        )
    )


def accuracy(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy`` per group."""
    return predictions_df.groupBy(*group_cols).agg(*accuracy_metrics())


def confusion_matrix(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each observed ``prediction`` and ``label`` pair per group."""
    return predictions_df.groupBy(*group_cols, "prediction", "label").agg(
        count("*").alias("n")
    )
