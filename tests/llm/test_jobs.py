"""Test the jobs on sample tables against equivalent SQL or, failing that, expected properties."""

import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import expr

from pricecast.llm import jobs, jobs_sql
from tests.llm.corpus import documents
from tests.llm.test_language_model import reference_base_scores
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import reference_groups
from tests.support import assert_rows, collect_rows, sample_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES, id="copies"),
        pytest.param(jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(jobs.quality_verdicts, jobs_sql.QUALITY_COUNTS, id="quality"),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql).to_arrow_table()
    assert_rows(
        job(spark, data_dir).select(expected.column_names), collect_rows(expected)
    )


def test_shard_assignments(spark, data_dir, docs):
    sharded = jobs.shard_assignments(spark, data_dir)
    assert_balanced_and_contiguous(sharded, 16)
    texts = [(doc_id, text.encode()) for doc_id, text, *_ in collect_rows(docs)]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(sharded.select("doc_id", "size", "text_crc32"), expected)


def test_near_duplicates(spark, data_dir, docs):
    expected = [
        (n, f"{bits % 2**64:016x}", min_id)
        for n, bits, min_id in reference_groups(collect_rows(docs))
    ]
    assert_rows(jobs.near_duplicates(spark, data_dir), expected)


def test_training_mixture_approximates_target_weights(spark):
    mixed = jobs.training_mixture(spark, sample_data_dir("sf0.1"))
    tokens_by_lang = dict(collect_rows(mixed.groupBy("lang").sum("n_tokens")))
    weights = jobs.TRAINING_MIX.lang_weights
    tokens_per_weight = sum(tokens_by_lang.values()) / sum(weights.values())
    assert tokens_by_lang == pytest.approx(
        {lang: tokens_per_weight * weights[lang] for lang in weights}, rel=0.02
    )


def test_predicts_quality_of_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        jobs.quality_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    recall = predictions.groupBy("quality").agg(expr("avg(int(predicted = quality))"))
    assert dict(collect_rows(recall)) == pytest.approx({0: 1, 1: 1}, abs=0.1)


def test_predicts_language_of_held_out_documents(spark, data_dir, docs):
    predictions = jobs.language_predictions(spark, data_dir).filter("held_out")
    held_out = [
        row for row in collect_rows(docs) if zlib.crc32(b"%d" % row[0]) % 4 == 2
    ]
    assert_rows(
        predictions.select("doc_id", "lang_pred"),
        [(n, lang) for n, _, lang, *_ in held_out],
    )


def test_language_model_trains_on_80_percent_split(spark, data_dir, docs):
    scores = jobs.language_model_scores(spark, data_dir)
    rows = collect_rows(docs)
    training_texts = [
        text for doc_id, text, *_ in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    base_scores = scores.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows(base_scores, reference_base_scores(rows, training_texts))
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_token_digests_match_known_values(spark):
    id_bytes = bytes([64, 1, 0, 0, 255, 192, 0, 0])
    decoded = b"a</w> <|endoftext|>"
    assert_rows(
        jobs.tokenize_with_digests(documents(spark, ["A<|endoftext|>", None])),
        [
            (
                0,
                2,
                sha256(id_bytes).hexdigest(),
                sha256(decoded).hexdigest(),
                [320, 49407],
            ),
            (1, 0, sha256().hexdigest(), sha256().hexdigest(), []),
        ],
    )
