import numpy as np
import pyarrow as pa
import pytest

from pricecast.llm.quality_classifier import (
    TERMS,
    classify_quality,
    embed_texts,
    fit_quality_model,
    term_frequencies,
)
from pricecast.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows


def labelled_text(number):
    """Return a synthetic (text, label) pair. Three in eight texts are corrupted and labelled 0."""
    text = generate_text(30 + number % 90, number, ("north", "south")[number % 3 % 2])
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:9]} " * 40,
    ]
    return (corrupted[number % 8], 0) if number % 8 < 3 else (text, 1)


TEXTS, QUALITY = zip(*map(labelled_text, range(400)), strict=True)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    training_labels = labels(spark, enumerate(QUALITY[:300]))
    return fit_quality_model(documents(spark, TEXTS), training_labels, max_labelled=200)


def test_classifies_unlabelled_texts_from_bounded_sample(spark, model):
    assert len(model.labels) <= 200
    scored = classify_quality(documents(spark, TEXTS).filter("doc_id >= 300"), model)
    assert_rows(scored.select("doc_id", "predicted"), list(enumerate(QUALITY))[300:])


def test_score_is_weighted_vote_of_nearest_neighbors(spark, model):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        similarities = (
            model.vectors @ embed_texts(pa.array([text.encode()]), model.projection)[0]
        )
        is_neighbor = similarities >= np.sort(similarities)[-60] - 1e-12
        expected.append(
            (
                doc_id,
                np.average(
                    model.labels[is_neighbor], weights=similarities[is_neighbor]
                ),
            )
        )
    assert sum(0.05 < score < 0.95 for _, score in expected) > 50
    scored = classify_quality(documents(spark, TEXTS), model, neighbors=60)
    assert_rows(scored.select("doc_id", "score"), expected)


def test_fit_collects_fewer_bytes_than_one_gram_matrix(spark, monkeypatch):
    df_class = type(spark.range(0))
    collected_bytes = []
    to_arrow = df_class.toArrow

    def with_size_capture(action):
        def wrapper(self):
            collected_bytes.append(to_arrow(self).nbytes)
            return action(self)

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_size_capture(getattr(df_class, name)))
    training_labels = labels(spark, enumerate(QUALITY))
    projection = fit_quality_model(
        documents(spark, TEXTS), training_labels, dimensions=5
    ).projection
    assert 0 < sum(collected_bytes) < 8 * TERMS**2

    tf = np.array([term_frequencies(text.encode()) for text in set(TEXTS)])
    idf = 1 + np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0)))
    expected = np.linalg.svd(tf * idf, full_matrices=False).Vh[:5] * idf
    assert np.allclose(
        projection @ projection.T, expected.T @ expected, rtol=0, atol=1e-9
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (4, None),
        (None, 1),
        (5, 1),
        (7, 1),
        (7, 0),
        (8, 1),
        (404, 0),
    ]
    model = fit_quality_model(odd_docs, labels(spark, label_rows))
    assert sorted(model.labels) == [0, 0.5, 1, 1]
    scores = collect_rows(
        classify_quality(odd_docs, model).select("text", "score", "predicted")
    )
    assert len(scores) == len(edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    assert {score for text, score, _ in scores if not (text or "").strip()} == {0.625}


def test_returns_neutral_score_without_usable_training_data(
    spark, odd_docs, no_docs, model
):
    for docs, label_rows in [
        (no_docs, [(1, 1)]),
        (odd_docs, []),
        (odd_docs, [(1, 0), (2, 1)]),
    ]:
        scored = classify_quality(
            odd_docs, fit_quality_model(docs, labels(spark, label_rows))
        )
        assert_rows(scored.select("score", "predicted").distinct(), [(0.5, 1)])
    assert classify_quality(no_docs, model).isEmpty()
