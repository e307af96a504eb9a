"""Document scoring with a log-bilinear language model trained on the corpus itself.

A softmax over millions of words is too expensive to compute per token, so the model uses a
class-based factorisation (Goodman, 2001): the network predicts a word's class from the preceding
classes, and the word's probability within its class is its smoothed relative frequency. Both
factors are normalised exactly.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from pricecast.llm.log_bilinear import LogBilinear
from pricecast.llm.repeats import rekey_skewed_duplicates
from pricecast.llm.texts import map_batches, row_key, text_bytes
from pricecast.llm.vocabulary import (
    SMOOTHING,
    Lexicon,
    build_lexicon,
    class_masses,
    count_words,
    tokenize,
)
from pricecast.operators.skew import task_count
from pricecast.sources.workspace import checkpoint_to_parquet
from pricecast.validation import require_positive_ints, require_valid_learning_rate


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters. ``common_words`` caps the broadcast lexicon size."""

    word_classes: int = 1_024
    suffix_classes: int = 512
    context: int = 2
    dimensions: int = 16
    epochs: int = 1
    merges_per_epoch: int = 4
    replica_tokens: int = 500_000
    learning_rate: float = 0.1
    common_words: int = 200_000
    seed: int = 23

    def __post_init__(self) -> None:
        sizes = {
            k: v for k, v in vars(self).items() if k not in ("learning_rate", "seed")
        }
        require_positive_ints(**sizes)
        require_valid_learning_rate(self.learning_rate)
        n_classes = self.word_classes + self.suffix_classes + 1
        if n_classes > 2**16 or n_classes**self.context >= 2**63:
            raise ValueError("a class must fit into 16 bits and a context into 63")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. The full vocabulary, ``counts``, stays distributed; the rest is fixed-size."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    masses: np.ndarray
    network: LogBilinear
    parameters: np.ndarray


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count words and train on every token of ``docs``. With empty input, all words are unknown.

    Each epoch is divided into ``merges_per_epoch`` random splits. A split's texts are assigned to
    replicas of about ``replica_tokens`` tokens, which train in parallel from the same parameters
    and are then averaged. Assignment depends on the seed, ids and texts, not on input partitioning.
    """
    counts_df = checkpoint_to_parquet(count_words(docs.select(text_bytes())))
    n_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lexicon = build_lexicon(
        counts_df, config.common_words, config.word_classes, config.suffix_classes
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(astuple(lexicon))
    masses = class_masses(counts_df, lexicon)
    network = LogBilinear(masses / masses.sum(), config.context, config.dimensions)

    def encode_classes(texts: pa.Array) -> list[bytes]:
        words, word_ids, lengths = tokenize(texts)
        classes = Lexicon(*broadcast_lexicon.value).look_up(words)[0][word_ids]
        return [
            sequence.tobytes() for sequence in np.split(classes, lengths.cumsum()[:-1])
        ]

    classes = map_batches(lambda: encode_classes, "binary", text_bytes()).alias(
        "classes"
    )
    sequences_df = checkpoint_to_parquet(
        docs.select(xxhash64(row_key()).alias("key"), classes)
    )
    sequences_df = rekey_skewed_duplicates(sequences_df)
    n_splits = config.merges_per_epoch
    n_replicas = math.ceil(n_tokens / n_splits / config.replica_tokens) or 1
    parameters = network.initial(config.seed)
    for step in range(config.epochs * n_splits):
        split_hash = xxhash64(lit(config.seed), lit(step // n_splits), "key")
        split_df = sequences_df.filter(pmod(split_hash, n_splits) == step % n_splits)
        assigned_df = split_df.withColumn(
            "replica", pmod(xxhash64(split_hash), n_replicas).cast("int")
        )
        parameters = _train_replicas(assigned_df, network, parameters, config, step)
    return LanguageModel(
        counts_df, n_tokens, vocab_size, broadcast_lexicon, masses, network, parameters
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the smoothed
    unigram baseline. End-of-text counts as a token, so a null or empty text has one token.
    Common words are looked up in the broadcast lexicon. Only rare words are joined with the
    vocabulary, once per text that contains them, which keeps hot keys out of the join. Rows with
    null or duplicate ids are scored individually, and other columns are ignored. Empty input
    returns no rows.
    """
    lexicon, masses = model.lexicon, model.masses
    network = model.network
    parameters = model.parameters
    partial_scores = map_batches(
        lambda: lambda texts: _compute_partial_scores(
            texts, Lexicon(*lexicon.value), masses, network, parameters
        ),
        "n_tokens long, n_common long, log_counts double, log_classes double, "
        "rare array<struct<word binary, times long>>",
        text_bytes(),
    )
    # Row ids only need to be unique. They are checkpointed before use so they stay stable.
    partial_scores_df = docs.select("doc_id", partial_scores.alias("sums"))
    indexed_df = checkpoint_to_parquet(
        partial_scores_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )

    smoothed_count = coalesce("count", lit(0)) + SMOOTHING
    rare_scores_df = (
        indexed_df.select("row", inline("rare"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(when(col("count") > 0, col("times"))).alias("n_rare"),
            F.sum(col("times") * log10(smoothed_count)).alias("log_rare"),
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return indexed_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_classes")).alias("score"),
    )


def _train_replicas(
    sequences_df: DataFrame,
    network: LogBilinear,
    initial_parameters: np.ndarray,
    config: LanguageModelConfig,
    step: int,
) -> np.ndarray:
    """Train the replicas and average their parameters in Spark, weighted by token count."""

    def train_replica(replica: pa.Table) -> pa.Table:
        sequences = replica.sort_by("key")["classes"].to_pylist()
        classes = np.frombuffer(b"".join(sequences), np.uint16)
        contexts = network.contexts(
            classes, np.array([len(seq) // 2 for seq in sequences])
        )
        rng = np.random.default_rng([config.seed, step, replica["replica"][0].as_py()])
        parameters = network.train(
            initial_parameters, contexts, classes, config.learning_rate, rng
        )
        return pa.table(
            {"tokens": [len(classes)], "parameters": [parameters.astype(np.float64)]}
        )

    means = (
        sequences_df.repartitionById(task_count(sequences_df.sparkSession), "replica")
        .groupBy("replica")
        .applyInArrow(train_replica, "tokens long, parameters array<double>")
        .select("tokens", posexplode("parameters"))
        .groupBy("pos")
        .agg((F.sum(col("tokens") * col("col")) / F.sum("tokens")).alias("mean"))
        .toArrow()
    )
    return (
        means.sort_by("pos")["mean"].to_numpy().astype(np.float32)
        if len(means)
        else initial_parameters
    )


def _compute_partial_scores(
    texts: pa.Array,
    lexicon: Lexicon,
    masses: np.ndarray,
    network: LogBilinear,
    parameters: np.ndarray,
) -> pa.Array:
    """Return each text's partial scores and the rare words that still need the vocabulary join."""
    words, word_ids, lengths = tokenize(texts)
    classes, counts = (per_word[word_ids] for per_word in lexicon.look_up(words))
    class_log_probs = network.log_probabilities(
        parameters, network.contexts(classes, lengths), classes
    )
    starts = lengths.cumsum() - lengths
    is_common = counts > 0

    rare_text_indices = np.repeat(np.arange(len(texts)), lengths)[~is_common]
    pair_keys, term_freqs = np.unique(
        rare_text_indices * len(words) + word_ids[~is_common], return_counts=True
    )
    rare_words = pa.StructArray.from_arrays(
        [words.take(pair_keys % len(words)), term_freqs], ["word", "times"]
    )
    offsets = pair_keys.searchsorted(np.arange(len(texts) + 1) * len(words))
    partial_scores = {
        "n_tokens": lengths.astype(np.int64),
        "n_common": np.add.reduceat(is_common, starts, dtype=np.int64),
        "log_counts": np.add.reduceat(np.log10(counts + SMOOTHING) * is_common, starts),
        "log_classes": np.add.reduceat(
            class_log_probs - np.log(masses)[classes], starts
        )
        / math.log(10),
        "rare": pa.ListArray.from_arrays(offsets, rare_words),
    }
    return pa.StructArray.from_arrays(
        list(partial_scores.values()), list(partial_scores)
    )
