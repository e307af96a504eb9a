"""Tokenization, corpus word counts and the word-to-class mapping used by the neural model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, length, substring

from pricecast.llm.texts import limit_arrow_batch_size

# Words are lowercased, so none can collide with the end-of-text token.
END = "END"
SMOOTHING = 0.5
SUFFIX_BYTES = 3
MAX_COMMON_WORD_BYTES = 64


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, as indexes into its distinct ``words``."""

    words: pa.Array
    index: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The top ``words`` and their ``counts`` by descending frequency; small enough to broadcast.

    The first ``word_classes`` words each have their own class. All other words, including
    out-of-vocabulary ones, are hashed by suffix into one of ``suffix_classes`` classes.
    """

    words: pa.Array
    counts: np.ndarray
    word_classes: int
    suffix_classes: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and count. Out-of-vocabulary words have a count of 0."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        suffixes = pc.binary_slice(words, -SUFFIX_BYTES, 2**31 - 1).dictionary_encode()
        hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
        suffix_ids = (
            self.word_classes
            + hashes[suffixes.indices.to_numpy()] % self.suffix_classes
        )
        class_ids = np.where(ranks < self.word_classes, ranks, suffix_ids)
        return class_ids.astype(np.uint16), np.append(self.counts, 0)[ranks]


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split on whitespace and append an ``END`` token to each text."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.view(pa.string())), END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for a binary column's tokens, pre-aggregating per batch and task."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize(batch[0])
            yield pa.record_batch(
                {"word": tokens.words, "count": np.bincount(tokens.index)}
            )

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_per_batch, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    counts: DataFrame, max_words: int, word_classes: int, suffix_classes: int
) -> Lexicon:
    """Build a lexicon of up to ``max_words`` top words, dropping ties that straddle the cutoff."""
    eligible = counts.filter(length("word") <= MAX_COMMON_WORD_BYTES)
    # N tokens have fewer than sqrt(2 N) distinct counts; the limit bounds the result for any N.
    histogram = (
        eligible.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(max_words)
    )
    cumulative_words = accumulate(num_words for _, num_words in histogram)
    cutoffs = [
        count
        for (count, _), n in zip(histogram, cumulative_words, strict=True)
        if n <= max_words
    ]
    top_words = eligible.filter(col("count") >= min(cutoffs, default=None)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks()
    frequencies = top_words["count"].to_numpy()
    return Lexicon(words, frequencies, min(word_classes, len(words)), suffix_classes)


def class_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return smoothed counts per class. Each suffix class reserves mass for one unknown word."""
    suffix_id = (
        crc32(substring("word", -SUFFIX_BYTES, SUFFIX_BYTES)) % lexicon.suffix_classes
    )
    suffix_masses = np.full(lexicon.suffix_classes, SMOOTHING)
    for index, mass in (
        counts.groupBy(suffix_id).agg(F.sum(col("count") + SMOOTHING)).collect()
    ):
        suffix_masses[index] += mass
    word_masses = lexicon.counts[: lexicon.word_classes] + SMOOTHING
    for word, mass in zip(
        lexicon.words[: len(word_masses)].to_pylist(), word_masses, strict=True
    ):
        suffix_masses[zlib.crc32(word[-SUFFIX_BYTES:]) % lexicon.suffix_classes] -= mass
    return np.append(word_masses, suffix_masses)
