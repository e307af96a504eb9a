"""Exact substring deduplication that matches texts against sharded suffix automata."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricecast.llm.stretches import find_candidate_segments
from pricecast.llm.suffix_automaton import SuffixAutomaton, build_automaton
from pricecast.llm.texts import map_batches, row_key, text_bytes, word_hashes
from pricecast.operators.skew import SALT, broadcast_if_small, salt_hot_keys, task_count
from pricecast.sources.workspace import checkpoint_to_parquet
from pricecast.validation import require_positive_ints

SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
MAX_BROADCAST_SHARDS = 1_024


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 32_768,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    Duplicates are detected on the original input, within and across documents, and all occurrences
    are removed. Returns each row with its remaining ``text`` (whitespace preserved), ``n_words``
    and ``n_removed``. Shorter texts are unchanged, and a null text stays null with counts of 0.
    Duplicate rows count as repeats, ids may be null, and an empty input returns no rows. Other
    columns pass through, and existing count columns are overwritten. ``shard_words`` and
    ``broadcast_words`` only affect the execution plan.
    """
    spans = repeated_spans(docs, min_words, shard_words, broadcast_words)
    row_spans = spans.groupBy("key").agg(
        collect_set(struct("first", "end")).alias("spans")
    )
    deduplicated = map_batches(
        lambda: lambda rows: [_remove_spans(**row.as_py()) for row in rows],
        "text binary, n_words long, n_removed long",
        struct("text", "spans"),
    )
    text = when(col("row.text").isNotNull(), col("rest.text").cast("string"))
    return (
        docs.drop("n_words", "n_removed")
        .select(row_key().alias("key"), struct("*").alias("row"))
        .join(broadcast_if_small(row_spans, size("spans")), "key", "left")
        .select("row", "row.text", "spans")
        .withColumn("text", text_bytes())
        .select("row", deduplicated.alias("rest"))
        .withColumn("row", col("row").withField("text", text))
        .select("row.*", "rest.n_words", "rest.n_removed")
    )


def repeated_spans(
    docs: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return possibly overlapping word ranges ``(key, first, end)`` covering all repeated passages.

    The corpus's own candidate passages form the reference set, split into shards of about
    ``shard_words`` words with one automaton each. Automata of the hottest shards are broadcast, up
    to ``broadcast_words`` words in total, so that a very common passage does not cause task skew.
    Segments for the remaining shards are shuffled by shard instead.
    """
    require_positive_ints(min_words=min_words, shard_words=shard_words)
    segments = find_candidate_segments(docs, min_words).withColumn(
        "words", octet_length("text") - octet_length(replace("text", lit(" "))) + 1
    )
    passages = checkpoint_to_parquet(
        segments.filter("is_reference").groupBy("owner", "text", "words").count()
    )
    num_shards = math.ceil((passages.agg(F.sum("words")).first()[0] or 1) / shard_words)
    shard = pmod(xxhash64("owner"), lit(num_shards)).alias("shard")
    passages = passages.select(shard, text_bytes().alias("text"), "words", "count")
    segments = segments.select(shard, "key", "start", text_bytes().alias("text"))

    is_broadcast = col("shard").isin(
        _select_broadcast_shards(segments, passages, broadcast_words)
    )
    broadcast_matches = _match_broadcast(
        segments.filter(is_broadcast), passages.filter(is_broadcast), min_words
    )
    shuffled_matches = _match_shuffled(
        segments.filter(~is_broadcast), passages.filter(~is_broadcast), min_words
    )
    matches = broadcast_matches.union(shuffled_matches).select(
        "key", "start", inline("spans")
    )
    return checkpoint_to_parquet(
        matches.selectExpr("key", "start + first as first", "start + end as end")
    )


def _select_broadcast_shards(
    segments: DataFrame, passages: DataFrame, max_words: int
) -> list[int]:
    shard_sizes = passages.groupBy("shard").agg(F.sum("words").alias("words"))
    shard_stats = segments.groupBy("shard").count().join(shard_sizes, "shard")
    hot_shards = shard_stats.orderBy(desc("count"), "shard").take(MAX_BROADCAST_SHARDS)
    cumulative_words = accumulate(row.words for row in hot_shards)
    return [
        row.shard
        for row, words in zip(hot_shards, cumulative_words, strict=True)
        if words <= max_words
    ]


def _match_broadcast(
    segments: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    def build_shard(shard: pa.Table) -> pa.Table:
        compressed = zstandard.compress(_build_shard_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [compressed]})

    spark = segments.sparkSession
    by_shard = passages.repartition(task_count(spark), "shard").groupBy("shard")
    automaton_rows = by_shard.applyInArrow(
        build_shard, "shard long, automaton binary"
    ).collect()
    automata = spark.sparkContext.broadcast(dict(automaton_rows))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_automaton = cache(
            lambda shard: SuffixAutomaton(zstandard.decompress(automata.value[shard]))
        )
        for batch in batches:
            yield _find_repeated_spans(batch, get_automaton, min_words)

    return segments.mapInArrow(match_batches, _match_schema(segments))


def _match_shuffled(
    segments: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    def match_shard(shard_segments: pa.Table, shard_passages: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(_build_shard_automaton(shard_passages))
        return _find_repeated_spans(shard_segments, lambda _: automaton, min_words)

    num_partitions = task_count(segments.sparkSession)
    keys = ["shard", SALT]
    segment_groups, passage_groups = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in salt_hot_keys(segments, passages, ["shard"], "key")
    )
    return segment_groups.cogroup(passage_groups).applyInArrow(
        match_shard, _match_schema(segments)
    )


def _build_shard_automaton(shard: pa.Table) -> bytes:
    hashed_texts = map(word_hashes, shard["text"].to_pylist())
    return build_automaton(zip(hashed_texts, shard["count"].to_pylist(), strict=True))


def _match_schema(segments: DataFrame) -> StructType:
    spans_schema = StructType.fromDDL("spans array<struct<first int, end int>>")
    return StructType([*segments.select("key", "start").schema, *spans_schema])


def _find_repeated_spans(
    segments: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.Table | pa.RecordBatch:
    """Return the ``key``, ``start`` and repeated ``spans`` of each segment."""
    spans = [
        get_automaton(shard.as_py()).repeated_spans(
            word_hashes(text.as_py()), min_words
        )
        for shard, text in zip(segments["shard"], segments["text"], strict=True)
    ]
    return segments.select(["key", "start"]).append_column(
        "spans", pa.array(spans, SPANS)
    )


def _remove_spans(
    text: bytes, spans: list[dict[str, int]] | None
) -> tuple[bytes, int, int]:
    """Remove the words in ``spans`` along with their trailing whitespace.

    Returns the remaining text, the original word count and the number of words removed.
    """
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(in_word & ~np.append(False, in_word[:-1]))
    if not spans:
        return text, len(starts), 0
    keep_word = np.ones(len(starts), bool)
    for span in spans:
        keep_word[span["first"] : span["end"]] = False
    keep_byte = np.repeat(
        np.append(True, keep_word), np.diff(starts, prepend=0, append=len(data))
    )
    return data[keep_byte].tobytes(), len(starts), int((~keep_word).sum())
