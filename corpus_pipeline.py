"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra ones. Null texts have no language
and are dropped in the first stage; other nulls, ties and duplicate rows are handled as documented
by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.llm.exact_dedup import drop_exact_duplicates
from pricecast.llm.jobs import TRAINING_MIX, tokenize_with_digests
from pricecast.llm.language_id import fit_language_profiles, keep_known_languages
from pricecast.llm.mixing import mix_sources
from pricecast.llm.simhash import drop_near_duplicates
from pricecast.sources.workspace import checkpoint_to_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return keep_known_languages(docs, fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights, one row per document and epoch."""
    packed_df = docs.selectExpr("doc_id", "text", "lang", "source", "struct(*) as row")
    return mix_sources(packed_df, TRAINING_MIX).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding digests of the token ids and of the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet on shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
