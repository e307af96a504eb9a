import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from pricecast.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from pricecast.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_rows

SMALL_SETTINGS = LanguageModelConfig(
    word_classes=30, suffix_classes=64, common_words=100, merges_per_epoch=2
)
TEXTS = [generate_text(100, n, lang) for n, lang in enumerate([*SYLLABLES] * 300)]


def reference_base_scores(rows, training_texts):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def test_nce_gradient_matches_finite_differences():
    network = LogBilinear(np.array([0.5, 0.3, 0.2]), 2, 2)
    rng = np.random.default_rng(1)
    initial_params = rng.normal(size=len(network.initial(0)))
    targets = rng.integers(3, size=6)
    noise = rng.integers(3, size=(2, 4))
    contexts = network.contexts(targets, np.array([4, 2]))
    assert contexts[[0, 3, 5]].tolist() == [
        [3, 3],
        [targets[2], targets[1]],
        [targets[4], 3],
    ]

    def loss(parameters):
        inputs, positions, outputs, biases = np.split(parameters, [8, 16, 22])
        predicted = inputs.reshape(4, 2)[contexts].reshape(6, 4) @ positions.reshape(
            4, 2
        )
        odds = np.exp(predicted @ outputs.reshape(3, 2).T + biases) / 4
        return sum(
            np.log1p(1 / odds[i, target]) + np.log1p(odds[i, noise[i // 3]]).sum()
            for i, target in enumerate(targets)
        )

    numerical_grad = [
        (loss(initial_params + step) - loss(initial_params - step)) / 2e-6
        for step in 1e-6 * np.eye(25)
    ]
    assert network.nce_gradient(
        initial_params, contexts, targets, noise
    ) == pytest.approx(numerical_grad, abs=1e-6)


@pytest.mark.parametrize("scale", [0.3, 5])
def test_class_probabilities_sum_to_one_even_when_scores_overflow(scale):
    network = LogBilinear(np.full(8, 1 / 8), 1, 4)
    parameters = np.random.default_rng(1).normal(0, scale, len(network.initial(0)))
    contexts, targets = np.divmod(np.arange(72), 8)
    log_probs = network.log_probabilities(
        parameters.astype(np.float32), contexts[:, None], targets
    )
    assert np.exp(log_probs).reshape(9, 8).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_first_word_probabilities_sum_to_one(spark):
    model = fit_language_model(documents(spark, TEXTS[:6]), SMALL_SETTINGS)
    oov_by_class = {
        zlib.crc32(b"%03d" % n) % SMALL_SETTINGS.suffix_classes: f"{n:03d}"
        for n in range(1000)
    }
    words = [
        *{word for text in TEXTS[:6] for word in text.split()},
        *oov_by_class.values(),
    ]
    scores = score_documents(documents(spark, [*words, ""]), model).orderBy("doc_id")

    top_words = model.lexicon.value[0].to_pylist()[: SMALL_SETTINGS.word_classes]
    total_prob = 0.0
    for word, (score,) in zip(
        [*words, None], collect_rows(scores.select("score")), strict=True
    ):
        if word is not None:
            word_class, end_class = (
                (
                    top_words.index(w)
                    if w in top_words
                    else len(top_words)
                    + zlib.crc32(w[-3:]) % SMALL_SETTINGS.suffix_classes
                )
                for w in (word.encode(), b"END")
            )
            context = np.array([[word_class, len(model.masses)]])
            end_log_prob = model.network.log_probabilities(
                model.parameters, context, np.array([end_class])
            )
            score -= end_log_prob[0] / math.log(10)
        total_prob += 10**score
    assert total_prob == pytest.approx(1, abs=1e-5)


def test_averaged_replicas_outperform_unigram_baseline_on_unseen_texts(spark):
    config = replace(
        SMALL_SETTINGS, replica_tokens=15_000, epochs=3, suffix_classes=512
    )
    docs = documents(spark, TEXTS)
    model = fit_language_model(docs.filter("doc_id >= 30"), config)
    for row in score_documents(docs.filter("doc_id < 30"), model).collect():
        assert row.score > row.base_score + 0.25 * row.n_tokens
    interleaved_text = " ".join(
        word for words in zip(*map(str.split, TEXTS[:3])) for word in words
    )
    row = score_documents(documents(spark, [interleaved_text]), model).first()
    assert row.score < row.base_score

    retrained_model = fit_language_model(
        docs.filter("doc_id >= 30").repartition(7), config
    )
    assert retrained_model.parameters == pytest.approx(model.parameters, abs=1e-4)


@pytest.mark.parametrize("common_words", [1, 20, 10_000])
def test_counts_are_exact_whether_broadcast_or_joined(odd_docs, common_words):
    config = replace(SMALL_SETTINGS, common_words=common_words)
    model = fit_language_model(odd_docs.filter("source = 'a'"), config)
    scores = score_documents(odd_docs, model)
    training_texts = [text for _, text, _, source in edge_case_rows() if source == "a"]
    assert_rows(
        scores.drop("score"), reference_base_scores(edge_case_rows(), training_texts)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores.select("score"))
    )


def test_all_words_are_out_of_vocabulary_without_training_data(odd_docs, no_docs):
    model = fit_language_model(no_docs, SMALL_SETTINGS)
    assert_rows(
        score_documents(odd_docs, model).drop("score"),
        reference_base_scores(edge_case_rows(), []),
    )
    assert score_documents(no_docs, model).isEmpty()
