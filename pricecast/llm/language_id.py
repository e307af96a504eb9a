"""Language identification with hyperdimensional letter-trigram profiles (Joshi et al., 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by binding its letter
vectors, each rotated by its position, and a text's profile is the bundle (sum) of its trigram
vectors. Trigrams are weighted by the square root of their count so frequent ones do not dominate.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from pricecast.llm.texts import limit_arrow_batch_size, map_batches, text_bytes

UNDETERMINED = "und"
CODE_POINT_BITS = 21
# Exceeds the number of living languages. Bounds the broadcast and catches a wrong label column.
MAX_LANGUAGES = 8_192
BLOCK_TEXTS = 128
BLOCK_TRIGRAMS = 1_024
SALTS = 16

Trigrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages`` and a unit-norm prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 2_048, seed: int = 23
) -> LanguageProfiles:
    """Fit one prototype per non-null ``lang`` from the trigrams of all its texts.

    Bundling is a sum, so trigrams are counted first and encoded only once per language.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64 from 192, got {dimensions!r}"
        )

    def build_partial_profile(group: pa.Table) -> pa.Table:
        trigrams = group["trigram"].to_numpy(), group["count"].to_numpy()
        vector = build_profiles([trigrams], dimensions, seed, np.float64)[0].astype(
            np.int64
        )
        return pa.table({"lang": group["lang"][:1], "vector": [vector]})

    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.filter(col("lang").isNotNull())
    prototypes = (
        labelled_df.select(col("lang").cast("string"), text_bytes().alias("text"))
        .mapInArrow(_count_by_language, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .withColumn("salt", pmod(xxhash64("trigram"), lit(SALTS)))
        .groupBy("lang", "salt")
        .applyInArrow(build_partial_profile, "lang string, vector array<long>")
        .groupBy("lang")
        .agg(
            aggregate(
                collect_list("vector"),
                array_repeat(lit(0).cast("long"), dimensions),
                lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
            ).alias("vector")
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it names no languages"
        )
    vectors = (
        prototypes["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(
        prototypes["lang"].to_pylist(), _l2_normalize(vectors.astype(float)), seed
    )


def identify_language(docs: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Add the nearest prototype's language as ``lang_pred`` and its cosine similarity as ``score``.

    Ties resolve to the first language in sorted order, and negative scores are clipped to 0. Null
    texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Predictions depend only on the full text, so duplicate rows get the same result.
    Existing ``lang_pred`` and ``score`` columns are replaced. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.prototypes)
    )
    seed = model.seed

    def predict_batch(
        counter: TrigramCounter, texts: pa.Array
    ) -> list[tuple[str, float]]:
        (languages, prototypes), predictions = broadcast_model.value, []
        for start in range(0, len(texts), BLOCK_TEXTS):
            block = [
                counter(text.as_py()) for text in texts[start : start + BLOCK_TEXTS]
            ]
            similarities = (
                _l2_normalize(build_profiles(block, prototypes.shape[1], seed))
                @ prototypes.T
            ).round(9)
            for (trigrams, _), scores in zip(block, similarities, strict=True):
                if len(trigrams) and languages:
                    predictions.append(
                        (languages[scores.argmax()], max(scores.max(), 0.0))
                    )
                else:
                    predictions.append((UNDETERMINED, 0.0))
        return predictions

    prediction = map_batches(
        lambda: partial(predict_batch, TrigramCounter()),
        "lang_pred string, score double",
        text_bytes(),
    )
    predictions_df = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), prediction.alias("found")
    )
    return predictions_df.select("row.*", "found.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Keep rows that match a known language, filling a null ``lang`` with the prediction.

    The default ``min_score`` is just above the cosine similarity of unrelated profiles, which is
    about 1 / sqrt(dimensions).
    """
    predictions_df = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    matched_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return matched_df.select(labelled_row.alias("row")).select("row.*")


class TrigramCounter:
    """Counts the trigrams of a text's lower-cased words, with one space around each word.

    A word is a run of letters and combining marks. A text without a letter has no trigrams.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._is_letter, self._in_word = np.zeros((2, len(code_points)), bool)
        for table, pattern in [
            (self._is_letter, r"\p{L}+"),
            (self._in_word, r"[\p{L}\p{M}]+"),
        ]:
            for match in regex.finditer(pattern, characters):
                table[match.start() : match.end()] = True

    def __call__(self, text: bytes) -> Trigrams:
        normalized = unicodedata.normalize("NFC", text.decode(errors="replace")).lower()
        code_points = np.frombuffer(
            f" {normalized} ".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        if not self._is_letter.take(code_points).any():
            return code_points[:0], code_points[:0]
        in_word = self._in_word.take(code_points)
        code_points = np.where(in_word, code_points, ord(" "))[
            in_word | np.append(True, in_word[:-1])
        ]
        trigrams = (
            code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
        ) << CODE_POINT_BITS | code_points[2:]
        return np.unique(trigrams, return_counts=True)


def build_profiles(
    doc_trigrams: Sequence[Trigrams],
    dimensions: int,
    seed: int,
    dtype: type = np.float32,
) -> np.ndarray:
    """Build one profile vector per text. Integer weights make the sums order-independent."""
    trigrams, counts = map(np.concatenate, zip(*doc_trigrams, strict=True))
    order = np.argsort(trigrams)
    rows = np.repeat(
        np.arange(len(doc_trigrams)), [len(ids) for ids, _ in doc_trigrams]
    )[order]
    weights = np.sqrt(counts[order]).round()
    unique_trigrams, doc_freqs = np.unique(trigrams, return_counts=True)
    columns = np.repeat(np.arange(len(unique_trigrams)), doc_freqs)

    negative_sums = np.zeros((len(doc_trigrams), dimensions))
    for start in range(0, len(unique_trigrams), BLOCK_TRIGRAMS):
        bits = trigram_bits(
            unique_trigrams[start : start + BLOCK_TRIGRAMS], dimensions, seed
        )
        block = slice(*columns.searchsorted([start, start + BLOCK_TRIGRAMS]))
        weight_matrix = np.zeros((len(doc_trigrams), len(bits)), dtype)
        weight_matrix[rows[block], columns[block] - start] = weights[block]
        negative_sums += weight_matrix @ bits.astype(dtype)
    return np.bincount(rows, weights, len(doc_trigrams))[:, None] - 2 * negative_sums


def trigram_bits(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode trigrams as bit vectors. A set bit represents -1, so binding is an XOR."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        code_points = (
            trigrams >> position * CODE_POINT_BITS & (1 << CODE_POINT_BITS) - 1
        )
        letters, inverse = np.unique(code_points, return_inverse=True)
        packed_vectors ^= np.roll(
            letter_bits(letters, dimensions, seed), position, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def letter_bits(code_points: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Generate each code point's random vector with SplitMix64, packing 64 signs per uint64."""
    words_per_vector = dimensions // 64
    counters = (
        code_points[:, None] + (seed << CODE_POINT_BITS)
    ) * words_per_vector + np.arange(words_per_vector)
    bits = counters.astype(np.uint64) * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = TrigramCounter()
    for batch in batches:
        trigrams_by_lang: dict[str, list[Trigrams]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            trigrams_by_lang.setdefault(lang, []).append(counter(text.as_py()))
        for lang, doc_trigrams in trigrams_by_lang.items():
            trigrams, counts = map(np.concatenate, zip(*doc_trigrams, strict=True))
            table = pa.table({"trigram": trigrams, "count": counts})
            totals = table.group_by("trigram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                pa.repeat(lang, len(totals)),
                totals["trigram"],
                totals["count_sum"],
            ]
            yield from pa.table(columns, ["lang", "trigram", "count"]).to_batches()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
