"""Cutting each group's candidates into cells that one task can hold.

A group that is small enough is a single cell. A larger one is cut along a *guide* that is drawn
from a sample of its points, and cut again if one level is not enough. Guides are rows of a table
and reach the data by a join, so nothing is gathered in one place.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from pricecast.operators.buckets import BUCKET, NUM_BUCKETS, Bucketing
from pricecast.operators.ordering import first_per_group
from pricecast.operators.skew import (
    MAX_BROADCAST_BYTES,
    SALT,
    broadcast_if_small,
    salt_hot_keys,
    salted_join,
)
from pricecast.operators.splits import is_daily
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_positive_ints

K = 7
CELL = "_cell"

# A cell aims at this many candidates, and one level cuts a cell at most MAX_FANOUT ways. So no
# sample holds much more than MAX_FANOUT * SAMPLES_PER_CELL points, however large its group is.
CELL_ROWS = 16_384
SAMPLES_PER_CELL = 256
MAX_FANOUT = 64

# Distances that differ by more than this cannot be equal once they are rounded.
DISTANCE_TOLERANCE = 2e-9


@dataclass(frozen=True)
class SearchSpec:
    """What to look for: the ``k`` candidates with equal ``keys`` that are nearest in ``features``.

    Distances are ``rounded`` to nine decimals by default, and the smaller ``id_col`` wins a tie.
    A neighbour is reported as a struct of ``distance``, ``neighbor_id`` and ``neighbor_<name>``
    for each column in ``carry``. Keys and ids must not be null, and features must be finite.

    A ``reach`` below 1 makes a search over several features approximate: a query visits only the
    cells within that share of the distance at which it has already found ``k`` neighbours.
    """

    id_col: str
    keys: Sequence[str] = ()
    features: Sequence[str] = ("open",)
    k: int = K
    carry: Sequence[str] = ("label",)
    reach: float = 1.0
    rounded: bool = True

    def __post_init__(self):
        require_positive_ints(k=self.k, features=len(self.features))
        if not 0 < self.reach <= 1:
            raise ValueError(
                f"reach must lie above 0 and be at most 1, got {self.reach!r}"
            )

    def with_spare(self) -> SearchSpec:
        """The search for one neighbour more, which leaves k once a row's own id is taken out."""
        return replace(self, k=self.k + 1)


class IndexLevel(NamedTuple):
    """One level of cuts: a ``_guide`` for each cell that is too large."""

    guides: DataFrame
    fanout: int
    fits_broadcast: bool


class CellIndex(ABC):
    """The ``candidates`` of a search, each marked with its cell. Runs jobs when it is built."""

    def __init__(self, train: DataFrame, search: SearchSpec):
        self.search = search
        self.cell_keys = [*search.keys, CELL]
        self.levels: list[IndexLevel] = []
        self._bucketing: Bucketing | None = None
        # Cells must stay several times wider than a neighbourhood, or most rows cross a border.
        self.samples_per_cell = max(SAMPLES_PER_CELL, 4 * search.k)

        described = {
            "neighbor_id": search.id_col,
            **{f"neighbor_{c}": c for c in search.carry},
        }
        self.described = list(described)
        self.candidates = self._at_root(train, search.id_col).select(
            *self.cell_keys,
            "_point",
            *[col(old).alias(new) for new, old in described.items()],
        )
        if not is_daily(train, search.id_col):
            sizes = train.groupBy(*search.keys).count()
            largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
            if total and largest > CELL_ROWS:
                self._cut(largest, total)

    def kept(self, buckets: int = NUM_BUCKETS) -> CellIndex:
        """Store the cells in buckets, so that each of many small searches reads only a few."""
        self._bucketing = Bucketing(self.cell_keys, buckets)
        table = Outputs(self.candidates.sparkSession).table("candidates")
        arranged = self._bucketing.arranged(self.candidates)
        self.candidates = table.replace(arranged, partition_by=[BUCKET])
        return self

    @abstractmethod
    def find(self, queries: DataFrame, query_id: str) -> DataFrame:
        """Add ``neighbors``, nearest first. A query without any candidate gives no row."""

    @abstractmethod
    def _point(self) -> Column:
        """A row's features as one value."""

    @abstractmethod
    def _coordinates(self) -> list[Column]:
        """The features, taken back out of ``_point``."""

    @abstractmethod
    def _guide(self, sample: Column, fanout: int) -> Column:
        """How to cut a cell into about ``fanout`` parts at most, from a sorted sample of it."""

    @abstractmethod
    def _place_candidates(self, candidates: DataFrame, level: IndexLevel) -> DataFrame:
        """Move candidates one level down."""

    def _at_root(self, rows: DataFrame, id_col: str) -> DataFrame:
        # Always 0, but not a literal: without other keys that would leave no equi-join.
        return rows.withColumns({CELL: xxhash64(id_col) % 1, "_point": self._point()})

    def _candidates_for(self, queries: DataFrame) -> DataFrame:
        if self._bucketing is None:
            return self.candidates
        visited = broadcast_if_small(queries.select(*self.cell_keys).distinct())
        nearby = self._bucketing.touched(self.candidates, queries)
        return nearby.join(visited, self.cell_keys, "semi")

    def _salted(
        self, queries: DataFrame, candidates: DataFrame, query_id: str
    ) -> tuple[DataFrame, DataFrame]:
        """Share out the queries of a busy cell, once that is worth a copy of its candidates."""
        if is_daily(queries, query_id):
            return queries.withColumn(SALT, lit(0)), candidates.withColumn(SALT, lit(0))
        return salt_hot_keys(
            queries, candidates, self.cell_keys, query_id, 2 * CELL_ROWS
        )

    def _without_surplus(self, candidates: DataFrame) -> DataFrame:
        """Of any number of candidates at one point, only the k smallest ids can be neighbours."""
        # The hash adds nothing to the grouping, but settles most comparisons of the sort at once.
        at_point = [xxhash64("_point"), *self.cell_keys, *self._coordinates()]
        return first_per_group(
            candidates, at_point, ["neighbor_id"], self.search.k
        ).drop("rank")

    def _cut(self, size: int, total: int) -> None:
        # Copies of one point go first, because no cut could part them.
        self.candidates = checkpoint(self._without_surplus(self.candidates))
        while size > CELL_ROWS:
            target = max(CELL_ROWS, math.ceil(size / MAX_FANOUT))
            fanout = math.ceil(size / target)
            draw = pmod(xxhash64("neighbor_id", lit(len(self.levels))), lit(target))
            guides = (
                self.candidates.filter(draw < self.samples_per_cell)
                .groupBy(*self.cell_keys)
                .agg(sort_array(collect_list("_point")).alias("_guide"))
                .filter(F.size("_guide") > self.samples_per_cell)
                .withColumn("_guide", self._guide(col("_guide"), fanout))
            )
            # Guides have a few entries per new cell, each a point and a few more words.
            guide_bytes = 4 * (total / target) * 8 * (len(self.search.features) + 4)
            level = IndexLevel(
                checkpoint(guides), fanout, guide_bytes <= MAX_BROADCAST_BYTES
            )
            self.levels.append(level)
            self.candidates, size = (
                self._place_candidates(self.candidates, level),
                target,
            )

    def _with_guide(self, rows: DataFrame, level: IndexLevel, id_col: str) -> DataFrame:
        """Add the ``_guide`` of each row's cell; null if that cell is not cut."""
        if level.fits_broadcast:
            return rows.join(broadcast(level.guides), self.cell_keys, "left")
        return salted_join(rows, level.guides, self.cell_keys, id_col, "left")
