import numpy as np
import pytest

from pricecast.llm.quality_rules import count_text, filter_by_quality, quality_report
from pricecast.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    quantiles,
)
from pricecast.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("", (0, 0, 0, 0, 0, 0, 0, 0)),
        ("É #1\n \n \nÉ #1\nÉ #1\r\n<a b>", (7, 14, 5, 1, 0, 4, 3, 3)),
        ("a " * 8, (8, 8, 0, 0, 0, 1, 0, 0)),
        ("b " + "a " * 9, (10, 10, 0, 0, 9, 1, 0, 0)),
        ("a b c d e f g h x\na b c d e f g\th y", (18, 18, 0, 0, 16, 2, 0, 0)),
    ],
)
def test_count_text_matches_known_values(text, counts):
    assert count_text(text.encode()) == counts


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.zeros(200), np.random.default_rng(1).lognormal(0, 3, 800))
    rows = [(n % 7, value) for n, value in enumerate([*values, None])]
    sketches = build_sketches(
        create_small_df(spark, rows, "part int, value double"), ["part"], "value"
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    n, *estimates = quantiles(merge_sketches(sketches, []), [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert n == 1000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_outlier_thresholds_are_per_source(spark, no_broadcasts):
    def generate_markup(seed):
        return generate_text(60, seed).replace(" ", "<> ")

    rows = [(n, generate_text(60, n), "north", "stories") for n in range(200)]
    rows += [(n, generate_markup(n), "north", "markup") for n in range(200, 240)]
    rows += [
        (-1, generate_markup(0), "north", "stories"),
        (-2, generate_markup(0), "north", "too small"),
    ]
    docs = documents(spark, [*rows, (-3, generate_markup(0), "north", "markup")])
    dropped = quality_report(docs, min_docs=30).filter("not kept")
    assert_rows(
        dropped.select("doc_id", "broken_rules"), [(-1, ["symbols"]), (-2, ["symbols"])]
    )
    assert_rows(
        filter_by_quality(docs, min_docs=30),
        collect_rows(docs.filter("doc_id not in (-1, -2)")),
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    word_counts = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in edge_case_rows()
    ]
    report = quality_report(odd_docs).select("doc_id", "n_words", "base_failed", "kept")
    assert_rows(report, [(doc_id, n, n < 20, n >= 20) for doc_id, n in word_counts])
    filtered = filter_by_quality(odd_docs)
    assert (
        filtered.columns == odd_docs.columns
        and filtered.filter("kept = 'extra'").count() == 6
    )
    assert quality_report(no_docs).isEmpty()
