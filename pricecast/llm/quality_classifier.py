"""A k-nearest-neighbour text quality classifier over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
    zip_with,
)

from pricecast.llm.prefix_sums import draw
from pricecast.llm.texts import map_batches, text_bytes, text_or_empty, word_hashes
from pricecast.sources.workspace import checkpoint, checkpoint_to_parquet
from pricecast.validation import require_positive_ints

# ASCII character classes. Two more classes cover the remaining ASCII and all non-ASCII bytes.
CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
KINDS = len(CHARACTER_KINDS) + 2
KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(CHARACTER_KINDS) if chr(byte) in chars),
        KINDS - 1 - (byte < 128),
    )
    for byte in range(256)
)
WORD_TERMS = 512
SHAPE_TERMS = KINDS**3
GAP_TERMS = 32
TERMS = WORD_TERMS + SHAPE_TERMS + GAP_TERMS
FITTING_TASKS = 6
BLOCK_ROWS = 128
TIE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """The term ``projection`` matrix, and the training examples' unit ``vectors`` and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_384,
    dimensions: int = 48,
    seed: int = 23,
) -> QualityModel:
    """Fit the model on a seeded sample of at most ``max_labelled`` ``(doc_id, quality)`` rows.

    The embedding space is spanned by the leading singular vectors of the sample's TF-IDF matrix,
    and ``max_labelled`` bounds the broadcast size. Null labels and labels without a matching
    document are ignored. Identical texts are deduplicated into one example with their mean label,
    so they get a single vote.
    """
    require_positive_ints(max_labelled=max_labelled, dimensions=dimensions)
    examples = checkpoint(
        _sample_labelled_examples(docs, labels, max_labelled, seed).repartition(
            FITTING_TASKS
        )
    )
    gram, doc_freq = _aggregate_term_stats(examples)
    idf = 1 + np.log((1 + examples.count()) / (1 + doc_freq))
    gram *= np.outer(idf, idf)
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]

    embedding = map_batches(
        lambda: lambda batch: list(embed_texts(batch, projection)),
        "array<double>",
        text_bytes(),
    )
    embedded = examples.select(embedding.alias("vector"), "quality").toArrow()
    vectors = embedded["vector"].combine_chunks().flatten().to_numpy()
    shape = len(embedded), projection.shape[1]
    return QualityModel(
        projection, vectors.reshape(shape), embedded["quality"].to_numpy()
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, neighbors: int = 15
) -> DataFrame:
    """Add ``score``, the cosine-weighted mean label of the nearest examples, and ``predicted``.

    The search is exact: texts are compared with all examples, one block at a time. Examples tied
    with the k-th neighbour are included. A text with no similar example, such as a null or wordless
    one, gets the mean label, and a model without examples scores every text 0.5. A score of 0.5 or
    more predicts 1. The score depends only on the full text, so duplicate rows score the same.
    Existing ``score`` and ``predicted`` columns are replaced, and empty input yields no rows.
    """
    require_positive_ints(neighbors=neighbors)
    scored = docs.withColumn("score", _knn_score(docs.sparkSession, model, neighbors))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def embed_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return a unit-length embedding for each text, or a zero vector if it has no known terms."""
    vectors = _term_matrix(texts) @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def term_frequencies(text: bytes) -> np.ndarray:
    """Return the square roots of a text's relative term frequencies in three feature groups.

    Hashed words capture topic, character-class trigrams capture formatting, and the distances
    between occurrences of the same word (in power-of-two buckets) capture repetitiveness.
    """
    hashes = word_hashes(text.lower())
    if not len(hashes):
        return np.zeros(TERMS)
    kinds = np.frombuffer(
        (b" " + text + b" ").translate(KIND_OF_BYTE), np.uint8
    ).astype(np.int16)
    positions = np.argsort(hashes, kind="stable")
    gaps = np.where(
        hashes[positions[1:]] == hashes[positions[:-1]], np.diff(positions), 0
    )
    histograms = (
        np.bincount((hashes % WORD_TERMS).astype(np.int64), minlength=WORD_TERMS),
        np.bincount(
            (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:],
            minlength=SHAPE_TERMS,
        ),
        np.bincount(np.frexp(np.append(gaps, 0))[1], minlength=GAP_TERMS),
    )
    return np.sqrt(np.concatenate([counts / counts.sum() for counts in histograms]))


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    valid_labels = checkpoint_to_parquet(
        labels.filter("quality is not null")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Downsample first so the sort before the limit stays small, however many labels there are.
    sort_key = draw(seed, "doc_id")
    candidates = valid_labels.filter(sort_key * valid_labels.count() < 2 * limit + 100)
    sample = broadcast(checkpoint(candidates.orderBy(sort_key, "doc_id").limit(limit)))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id")
    deduped_by_id = texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    return deduped_by_id.groupBy("text").agg(avg("quality").alias("quality"))


def _term_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([term_frequencies(text.as_py()) for text in texts]).reshape(
        -1, TERMS
    )


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start : start + BLOCK_ROWS] for start in range(0, len(texts), BLOCK_ROWS)
    )


def _aggregate_term_stats(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower triangle of the term Gram matrix and each term's document frequency.

    Spark aggregates the partial sums by term, so only the totals are collected to the driver. They
    are added in partition order to keep the floating-point results reproducible.
    """

    def add_partial(totals: Column, partial: Column) -> Column:
        return zip_with(totals, partial["sums"], lambda acc, x: zeroifnull(acc) + x)

    partials = sort_array(collect_list(struct("task", "sums")))
    term_stats = (
        examples.select(text_bytes())
        .mapInArrow(_partial_term_stats, "term long, sums array<double>")
        .withColumn("task", spark_partition_id())
        .groupBy("term")
        .agg(
            aggregate(partials, array().cast("array<double>"), add_partial).alias(
                "sums"
            )
        )
        .toArrow()
    )
    gram = np.zeros((TERMS, TERMS))
    doc_freq = np.zeros(TERMS)
    for term, total in zip(term_stats["term"].to_pylist(), term_stats["sums"]):
        sums = total.values.to_numpy()
        gram[term, : term + 1], doc_freq[term] = sums[:-1], sums[-1]
    return gram, doc_freq


def _partial_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lower-triangular Gram row and document frequency of each term in a partition."""
    gram, doc_freq = np.zeros((TERMS, TERMS)), np.zeros(TERMS)
    for batch in batches:
        for tf_matrix in map(_term_matrix, _blocks(batch[0])):
            gram += tf_matrix.T @ tf_matrix
            doc_freq += (tf_matrix > 0).sum(axis=0)
    seen_terms = np.flatnonzero(doc_freq)
    if len(seen_terms):
        sums = [
            np.append(gram[term, : term + 1], doc_freq[term]) for term in seen_terms
        ]
        yield pa.record_batch({"term": seen_terms, "sums": sums})


def _knn_score(spark: SparkSession, model: QualityModel, neighbors: int) -> Column:
    if not len(model.labels):
        return lit(0.5)
    broadcast_model = spark.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_block(texts: pa.Array) -> np.ndarray:
        projection, vectors, labels = broadcast_model.value
        similarities = embed_texts(texts, projection) @ vectors.T
        kth = max(0, len(labels) - neighbors)
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None] - TIE, TIE
        )
        row_idx, neighbor_idx = np.divmod(
            np.flatnonzero(similarities >= threshold), len(labels)
        )
        weights = similarities[row_idx, neighbor_idx]
        weight_sums = np.bincount(row_idx, weights, len(texts))
        label_sums = np.bincount(row_idx, weights * labels[neighbor_idx], len(texts))
        return np.divide(
            label_sums,
            weight_sums,
            out=np.full(len(texts), labels.mean()),
            where=weight_sums > 0,
        )

    def score_batch(texts: pa.Array) -> np.ndarray:
        return np.concatenate([score_block(block) for block in _blocks(texts)]).round(9)

    return map_batches(lambda: score_batch, "double", text_bytes())
