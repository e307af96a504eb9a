from collections import Counter

import numpy as np
import pytest

from pricecast.llm import language_id
from pricecast.llm.language_id import (
    TrigramCounter,
    fit_language_profiles,
    identify_language,
    keep_known_languages,
    letter_bits,
    build_profiles,
)
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows

ROWS = [
    (n, generate_text(5 + n % 40, n, lang), lang, "a")
    for n, lang in enumerate([*SYLLABLES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_profiles(documents(spark, ROWS[:120]))


def reference_profile(*padded_texts):
    def letter_vector(character):
        bits = letter_bits(np.array([ord(character)]), 2048, 23)
        return 1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int)

    trigram_counts = Counter(
        text[i : i + 3] for text in padded_texts for i in range(len(text) - 2)
    )
    return sum(
        round(count**0.5)
        * np.roll(letter_vector(a), 128)
        * np.roll(letter_vector(b), 64)
        * letter_vector(c)
        for (a, b, c), count in trigram_counts.items()
    )


def test_profile_is_weighted_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_TRIGRAMS", 4)
    texts = ["Bananana, 42 ÉTÉ!", "", "a"]
    profiles = build_profiles(
        [TrigramCounter()(text.encode()) for text in texts], 2048, 23
    )
    assert (
        profiles
        == [reference_profile(" bananana été "), [0] * 2048, reference_profile(" a ")]
    ).all()


def test_prototype_is_normalized_profile_of_all_texts_in_language(model):
    expected = reference_profile(
        *(f" {text} " for _, text, lang, _ in ROWS[:120] if lang == "east")
    )
    assert model.languages == ["east", "north", "south"]
    assert model.prototypes[0] == pytest.approx(expected / np.linalg.norm(expected))


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    mislabelled = documents(
        spark, [(n, text, "north", "b") for n, text, *_ in ROWS[120:]]
    )
    predictions = identify_language(mislabelled, model).select("doc_id", "lang_pred")
    assert_rows(predictions, [(n, lang) for n, _, lang, _ in ROWS[120:]])


def test_drops_unknown_scripts_and_fills_missing_labels(spark, model):
    known_lang_text = generate_text(30, "new", "east")
    rows = [
        (1, known_lang_text, None, "a"),
        (2, "η γάτα κοιμάται στον ήλιο", "north", "a"),
        (3, "1", "", ""),
    ]
    assert_rows(
        keep_known_languages(documents(spark, rows), model),
        [(1, known_lang_text, "east", "a")],
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same", "zz", "a"), (2, "same", "aa", "a")])
    predictions = identify_language(docs, fit_language_profiles(docs))
    assert_rows(predictions.select("lang_pred", "score"), [("aa", 1.0)] * 2)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    edge_case_model = fit_language_profiles(odd_docs)
    predictions = collect_rows(
        identify_language(odd_docs, edge_case_model).select(
            "text", "lang_pred", "score"
        )
    )
    assert edge_case_model.languages == ["north", "south"] and len(predictions) == len(
        edge_case_rows()
    )
    for text, lang, score in predictions:
        assert (lang == "und") != any(map(str.isalpha, text or "")) and 0 <= score <= 1
    assert (
        keep_known_languages(odd_docs, edge_case_model).schema.names == odd_docs.columns
    )
    assert keep_known_languages(odd_docs, fit_language_profiles(no_docs)).isEmpty()
    assert identify_language(no_docs, model).isEmpty()
