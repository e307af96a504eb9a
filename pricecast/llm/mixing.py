"""Mix sources to target weights by allocating a token budget over a domain/language/source tree."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from pricecast.llm.prefix_sums import draw, with_running_total
from pricecast.llm.texts import row_key, word_count
from pricecast.operators.ordering import unbounded_window
from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint, checkpoint_to_parquet

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture weights, each relative to its siblings in the tree.

    ``domains`` maps each source to its domain; unmapped sources share the null domain. Any value
    without an explicit weight, including null, gets ``other_weight``, and a weight of 0 excludes a
    branch. ``budget`` is the target token count and defaults to the size of the corpus. No source
    is read more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    budget: int | None = None
    max_epochs: float = 2.0
    seed: int = 23

    def __post_init__(self) -> None:
        weights = [
            self.other_weight,
            *chain(*(level.values() for level in self.weights)),
        ]
        if not all(0 <= value < math.inf for value in (*weights, self.budget or 0)):
            raise ValueError("weights and budget must be finite and not negative")
        if not 0 < self.max_epochs < math.inf:
            raise ValueError(
                f"max_epochs must be positive and finite, got {self.max_epochs!r}"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning each row once per zero-based ``epoch`` that selects it.

    Each leaf of the tree is a (language, source) pair. It is read in epochs, each with its own
    seeded order, up to the document boundary nearest to the leaf's quota (see ``allocate_budget``).
    ``tokens`` is the token count of a document and defaults to its word count. Only keys and token
    counts are sorted, which yields one cutoff per leaf, so texts can be filtered without a shuffle.

    Null or negative token counts are treated as 0. A leaf without tokens yields no rows, as does
    empty input. A null language or source forms its own branch. Rows with the same id and text all
    count towards the quota and are selected together. An existing ``epoch`` column is replaced.
    """
    tokens = greatest((word_count() if tokens is None else tokens).cast("long"), lit(0))
    key_cols = [
        struct("lang", "source").alias("leaf"),
        xxhash64(row_key()).alias("key"),
    ]
    doc_sizes = checkpoint_to_parquet(docs.select(*key_cols, tokens.alias("tokens")))

    leaves = doc_sizes.groupBy("leaf.lang", "leaf.source").agg(
        F.sum("tokens").alias("tokens")
    )
    leaf_epochs = broadcast_if_small(
        allocate_budget(leaves, config).select(
            struct("lang", "source").alias("leaf"),
            expr("int(quota div tokens)").alias("full_epochs"),
            (col("quota") % col("tokens")).alias("rest"),
        )
    )
    sort_key = draw(config.seed, "full_epochs", "key")
    partial_epoch = (
        doc_sizes.join(leaf_epochs.filter("rest > 0"), "leaf")
        .groupBy("leaf", "rest", sort_key.alias("draw"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    cutoffs = (
        with_running_total(partial_epoch, ["leaf"], ["draw"], col("tokens"))
        .filter("2 * before + tokens <= 2 * rest")
        .groupBy("leaf")
        .agg(F.max("draw").alias("cutoff"))
    )

    num_epochs = col("full_epochs") + when(sort_key <= col("cutoff"), 1).otherwise(0)
    return (
        docs.drop("epoch")
        .select(*key_cols, struct("*").alias("row"))
        .join(leaf_epochs, "leaf")
        .join(broadcast_if_small(cutoffs), "leaf", "left")
        .filter(num_epochs > 0)
        .select("row.*", explode(sequence(lit(0), num_epochs - 1)).alias("epoch"))
    )


def allocate_budget(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the ``domain`` and token ``quota`` of each leaf ``(lang, source, tokens)``.

    Capacities are summed bottom-up and the budget is allocated top-down. A node that cannot fill
    its share is capped at its capacity, and the shortfall is redistributed to its siblings by
    weight; it only passes to the parent's siblings once they are all saturated. A budget above the
    total capacity saturates every leaf. Leaves with no tokens or in a zero-weight branch are
    dropped.
    """
    with_domain = leaves.withColumn(
        "domain", _look_up(config.domains, "source").cast("string")
    )
    weights = [
        coalesce(_look_up(weight_map, level), lit(config.other_weight)).cast("double")
        for level, weight_map in zip(LEVELS, config.weights, strict=True)
    ]
    tree = checkpoint(
        with_domain.select(*LEVELS, "tokens", array(*weights).alias("weights"))
    )
    budget = (
        tree.agg(F.sum("tokens")).first()[0] if config.budget is None else config.budget
    )
    tree = tree.filter("tokens > 0 and array_min(weights) > 0").withColumns(
        {
            "capacity": floor(col("tokens") * config.max_epochs),
            "share": lit(float(budget or 0)),
        }
    )
    for depth in range(len(LEVELS)):
        tree = checkpoint(_allocate_level(tree, depth))
    return tree.select(*LEVELS, "tokens", F.round("share").cast("long").alias("quota"))


def _allocate_level(tree: DataFrame, depth: int) -> DataFrame:
    """Split each parent's ``share`` among its children at ``depth`` by weighted water-filling.

    Each leaf row comes in with the parent's share and is returned with that of its node at
    ``depth``. Siblings get min(capacity, rate * weight) at the rate that uses up the parent's
    share. With siblings in saturation order, each one's candidate rate assumes that only those
    before it are saturated, and the highest candidate is the true rate.
    """
    tree = tree.withColumn("node", struct(*LEVELS[: depth + 1]))
    nodes = tree.groupBy("node").agg(
        F.sum("capacity").alias("capacity"),
        F.max(col("weights")[depth]).alias("weight"),
        F.max("share").alias("share"),
    )
    window = Window.partitionBy(
        *(col("node")[level] for level in LEVELS[:depth])
    ).orderBy(col("capacity") / col("weight"), "node")
    prior_capacity = F.sum("capacity").over(window) - col("capacity")
    reverse_window = window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    candidate_rate = (col("share") - prior_capacity) / F.sum("weight").over(
        reverse_window
    )
    rate = F.max("proposal").over(unbounded_window(window))
    shares = nodes.withColumn("proposal", candidate_rate).select(
        "node", least("capacity", rate * col("weight")).alias("share")
    )
    return tree.drop("share").join(shares, "node").drop("node")


def _look_up(mapping: Mapping, key_col: str) -> Column:
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), col(key_col))
