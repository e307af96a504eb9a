"""Jobs that each run one operator on the full ``documents`` table with production settings."""

from __future__ import annotations

import os
from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, size

from pricecast.llm.bpe import WordBpe
from pricecast.llm.exact_dedup import ExactDuplicateIndex
from pricecast.llm.language_id import fit_language_profiles, identify_language
from pricecast.llm.language_model import fit_language_model, score_documents
from pricecast.llm.mixing import MixtureConfig, mix_sources
from pricecast.llm.quality_classifier import classify_quality, fit_quality_model
from pricecast.llm.quality_rules import COUNTS, quality_report
from pricecast.llm.sharding import assign_shards
from pricecast.llm.simhash import near_duplicate_groups
from pricecast.llm.substring_dedup import remove_repeated_passages
from pricecast.llm.texts import (
    BatchFunction,
    is_held_out,
    map_batches,
    map_texts,
    text_bytes,
    word_count,
)
from pricecast.sources.workspace import new_scratch_path, checkpoint_to_parquet

TOKENIZER_FILE = "word_bpe_49k.json"
DECODE_BATCH_ROWS = 128
SOURCES_BY_DOMAIN = {
    "web": range(10),
    "books": range(10, 15),
    "reference": range(15, 20),
}
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, source_ids in SOURCES_BY_DOMAIN.items()
        for n in source_ids
    },
    domain_weights={"web": 6, "books": 2.5, "reference": 1.5},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 1.5},
    max_epochs=2,
)


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, stratified by source."""
    metadata_df = _documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        "source",
    )
    return assign_shards(checkpoint_to_parquet(metadata_df), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints."""
    groups_df = near_duplicate_groups(
        _documents(spark, data_dir), max_distance=max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents against thresholds learned per language and source, listing failed rules."""
    report_df = quality_report(_documents(spark, data_dir))
    return report_df.select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "broken_rules"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove all repeated passages and return word counts and a hash of the remaining text."""
    cleaned_df = remove_repeated_passages(_documents(spark, data_dir), min_words)
    digest = map_texts(
        lambda text: sha256(b" ".join(text.split())).hexdigest(), "string"
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch that includes it."""
    docs = _documents(spark, data_dir).withColumn("n_tokens", word_count())
    mixture_df = mix_sources(docs, TRAINING_MIX, col("n_tokens"))
    return mixture_df.select("doc_id", "lang", "source", "epoch", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its labelled neighbours. A third of the labels is held out."""
    docs = _documents(spark, data_dir)
    held_out = is_held_out(folds=3, remainder=1)
    train_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored_df = classify_quality(docs, fit_quality_model(docs, train_labels_df))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical row. Set ``state_dir`` to ingest files incrementally."""
    index = ExactDuplicateIndex(
        spark, f"{data_dir}/documents.parquet", state_dir or new_scratch_path(spark)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        index.ingest()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the corpus, holding out a fifth, and score every document."""
    docs = _documents(spark, data_dir)
    held_out = is_held_out(folds=5, remainder=1)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Hash each document's token ids and decoded text for comparison with other tokenizers."""
    return tokenize_with_digests(_documents(spark, data_dir), tokenizer).drop(
        "token_ids"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = _documents(spark, data_dir)
    held_out = is_held_out(folds=4, remainder=2)
    predictions_df = identify_language(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenize_with_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, token count, and hashes of the ids and the decoded text.

    The ids are hashed as little-endian 32-bit integers. The tokenizer path defaults to
    ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    bpe = WordBpe(
        docs.sparkSession,
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    result = map_batches(
        lambda: partial(_round_trip_batch, bpe.batch_encoder(), bpe.batch_decoder()),
        "ids_sha256 string, decoded_sha256 string, token_ids array<int>",
        text_bytes(),
    )
    n_tokens = size("result.token_ids").cast("long").alias("n_tokens")
    return docs.select("doc_id", result.alias("result")).select(
        "doc_id", n_tokens, "result.*"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _round_trip_batch(
    encode: BatchFunction, decode: BatchFunction, texts: pa.Array
) -> pa.Array:
    token_ids = encode(texts)
    batches = (
        token_ids[start : start + DECODE_BATCH_ROWS]
        for start in range(0, len(token_ids), DECODE_BATCH_ROWS)
    )
    decoded = (text.as_buffer() for batch in batches for text in decode(batch))
    packed_ids = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    digests = (
        [sha256(data).hexdigest() for data in column]
        for column in (packed_ids, decoded)
    )
    field_names = ["ids_sha256", "decoded_sha256", "token_ids"]
    return pa.StructArray.from_arrays([*digests, token_ids], field_names)
