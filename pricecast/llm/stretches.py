"""Route each text segment to the reference shard it must be matched against.

Matching every document against every shard would be quadratic in the corpus size. Instead, each
word window gets a content-defined *anchor*, the minimum hash of its shorter n-grams (winnowing,
Schleimer et al., 2003), and each anchor gets an *owner*, one of the text blocks where it occurs.
Identical windows then have the same owner. Adjacent windows usually do too, so they are routed
together as one *segment*. A window whose anchor occurs only once cannot be a duplicate and is
pruned. A shared anchor only identifies candidates; the automata verify the matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)

from pricecast.llm.texts import WORD, map_batches, row_key, text_bytes, word_hashes
from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint_to_parquet

# Words per text block (the ``place`` column), so a very long text is split across many owners.
PLACE_WORDS = 2_048
# An anchor with more occurrences is a hot key: routing them all to one shard would overload it.
CROWD = 24
_MULTIPLIER = 0x9E3779B97F4A7C15


def find_candidate_segments(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``(key, start, text, owner, is_reference)`` for segments that may contain a duplicate.

    Each occurrence of a window is in at most one segment. If a window is duplicated, all its
    occurrences are in segments with the same owner, and at least two are in reference segments.

    Segments with a hot anchor are rerouted using the hash of the whole window as the anchor. Those
    that are still hot are copies of one window, barring a 64-bit hash collision, so two of them
    suffice as references.
    """
    full_texts = docs.select(row_key().alias("key"), lit(0).alias("start"), "text")
    coarse_runs = _find_shared_runs(
        full_texts, min_words, phrase_words=(min_words + 2) // 3
    )
    routing = {
        "owner": when(~col("is_crowded"), col("owner")),
        "is_reference": lit(True),
    }
    routed = _cut(full_texts, coarse_runs.withColumns(routing), min_words)

    hot_segments = routed.filter("owner is null").select(full_texts.columns)
    fine_runs = _find_shared_runs(hot_segments, min_words, phrase_words=min_words)
    is_reference = expr("not is_crowded or place in (owner, last_place)")
    rerouted = _cut(
        hot_segments, fine_runs.withColumn("is_reference", is_reference), min_words
    )
    return routed.filter("owner is not null").union(rerouted)


def _find_shared_runs(
    segments: DataFrame, min_words: int, phrase_words: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once.

    A run is ``windows`` consecutive windows with the same anchor, starting at offset ``first``.
    """
    anchor_runs = map_batches(
        lambda: lambda texts: _batch_anchor_runs(texts, min_words, phrase_words),
        "array<struct<anchor long, first int, windows int, recurs boolean>>",
        text_bytes(),
    )
    block_id = xxhash64("key", expr(f"(start + first) div {PLACE_WORDS}"))
    runs = segments.select("key", "start", anchor_runs.alias("runs"))
    runs = checkpoint_to_parquet(
        runs.select("key", "start", inline("runs"))
    ).withColumn("place", block_id)
    anchors = runs.groupBy("anchor").agg(
        ((count("*") > 1) | bool_or("recurs")).alias("is_shared"),
        (count("*") > CROWD).alias("is_crowded"),
        F.min("place").alias("owner"),
        F.max("place").alias("last_place"),
    )
    # Checkpoint the anchors to get a plain shuffle join, whose skewed partitions AQE can split.
    shared_anchors = checkpoint_to_parquet(
        anchors.filter("is_shared").drop("is_shared")
    )
    return runs.join(shared_anchors, "anchor")


def _cut(segments: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent runs with the same routing and extract their text from ``segments``."""
    segment_keys = ["key", "start"]
    routing_keys = ["owner", "is_reference"]
    run_window = Window.partitionBy(*segment_keys, *routing_keys).orderBy("first")
    island_id = col("first") + col("windows") - F.sum("windows").over(run_window)
    ranges = (
        runs.select(*segment_keys, *routing_keys, "first", "windows")
        .distinct()
        .repartition(*segment_keys)
        .withColumn("skipped", island_id)
        .groupBy(*segment_keys, *routing_keys, "skipped")
        .agg(
            F.min("first").alias("first"), F.sum("windows").cast("int").alias("windows")
        )
        .groupBy(*segment_keys)
        .agg(collect_list(struct("first", "windows", *routing_keys)).alias("ranges"))
    )
    words = F.slice("words", col("first") + 1, col("windows") + min_words - 1)
    return checkpoint_to_parquet(
        segments.join(broadcast_if_small(ranges, size("ranges")), segment_keys)
        .select(
            *segment_keys,
            "ranges",
            regexp_extract_all("text", lit(WORD), 0).alias("words"),
        )
        .select(*segment_keys, "words", inline("ranges"))
        .select(
            "key",
            (col("start") + col("first")).alias("start"),
            array_join(words, " ").alias("text"),
            *routing_keys,
        )
    )


def _batch_anchor_runs(texts: pa.Array, min_words: int, phrase_words: int) -> pa.Array:
    weights = np.full(phrase_words, _MULTIPLIER, np.uint64).cumprod()
    text_runs = [
        _text_anchor_runs(word_hashes(text.as_py()), weights, min_words)
        for text in texts
    ]
    anchors, starts, lengths, recurs = map(np.concatenate, zip(*text_runs, strict=True))
    runs = pa.StructArray.from_arrays(
        [
            anchors.view(np.int64),
            starts.astype(np.int32),
            lengths.astype(np.int32),
            recurs,
        ],
        ["anchor", "first", "windows", "recurs"],
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(len(run[0]) for run in text_runs)]), runs
    )


def _text_anchor_runs(
    hashes: np.ndarray, weights: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the anchors, start offsets, lengths and ``recurs`` flags of one text's runs.

    ``recurs`` marks anchors that occur more than once in the text, in which case a single run may
    contain duplicate windows.
    """
    ngram_hashes = (
        np.convolve(hashes, weights, "valid")
        if len(hashes) >= min_words
        else hashes[:0]
    )
    anchors, span = ngram_hashes, 1
    while remaining := min_words - len(weights) + 1 - span:
        step = min(span, remaining)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step
    starts = np.flatnonzero(anchors != np.append(~anchors[:1], anchors[:-1]))
    lengths = np.append(starts[1:], len(anchors)) - starts
    anchors = anchors[starts]
    ngram_hashes = np.sort(ngram_hashes)
    recurs = (
        ngram_hashes.searchsorted(anchors, "right") - ngram_hashes.searchsorted(anchors)
        > 1
    )
    return anchors, starts, lengths, recurs
