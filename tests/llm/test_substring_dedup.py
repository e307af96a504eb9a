import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricecast.llm import stretches
from pricecast.llm.substring_dedup import remove_repeated_passages
from pricecast.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_rows, collect_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def reference_substring_dedup(rows, min_words):
    tokenized = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]

    def get_ngrams(words):
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(
        ngram for _, words in tokenized for ngram in get_ngrams(words)
    )
    for doc_id, words in tokenized:
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(min_words)}
        yield doc_id, [w for i, w in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def assert_matches_reference(cleaned, rows, min_words):
    actual = collect_rows(cleaned.select("doc_id", "text", "n_words", "n_removed"))
    actual = [(doc_id, split_words(text), *counts) for doc_id, text, *counts in actual]
    assert_rows(actual, reference_substring_dedup(rows, min_words))


@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 2)), max_size=4), SEQUENCES)
def test_matching_statistics_equal_brute_force_search(passages, text):
    def count_occurrences(pattern):
        return sum(
            n * (p[i : i + len(pattern)] == pattern)
            for p, n in passages
            for i in range(len(p))
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(
        build_automaton((np.array(words, np.uint64), n) for words, n in passages)
    )
    assert list(automaton.matching_statistics(np.array(text, np.uint64))) == expected


def test_removes_repeats_of_at_least_35_words_and_preserves_whitespace(spark):
    long_passage = generate_text(35, "long")
    short_passage = generate_text(34, "short")
    texts = [
        f" A\n{long_passage}\n\nB  {short_passage} C",
        f"D {short_passage}\tE " + long_passage.replace(" ", "\n"),
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, texts)).select("text", "n_removed"),
        [(f" A\nB  {short_passage} C", 35), (f"D {short_passage}\tE ", 35)],
    )


@pytest.mark.parametrize("broadcast_words", [0, 700, 10**6])
def test_matches_reference_at_each_broadcast_threshold(
    spark, monkeypatch, no_broadcasts, broadcast_words
):
    monkeypatch.setattr(stretches, "CROWD", 4)
    monkeypatch.setattr(stretches, "PLACE_WORDS", 30)
    rng = random.Random(broadcast_words)
    boilerplate = generate_text(11, "notice")
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(40)]
    texts += [
        f"{generate_text(20, n)} {boilerplate} {generate_text(15, n // 2)}"
        for n in range(60)
    ]
    texts += [*[generate_text(50, "copy")] * 30, "z " * 8, "y " * 9, "p q " * 5]
    cleaned = remove_repeated_passages(documents(spark, texts), 8, 300, broadcast_words)
    assert_matches_reference(cleaned, enumerate(texts), 8)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned = remove_repeated_passages(odd_docs)
    assert_matches_reference(cleaned, edge_case_rows(), 35)
    assert cleaned.filter("text is null and spans = 'extra'").count() == 2
    assert remove_repeated_passages(no_docs).isEmpty()
