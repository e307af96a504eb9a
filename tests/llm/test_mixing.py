from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from pricecast.llm.mixing import MixtureConfig, allocate_budget, mix_sources
from pricecast.llm.prefix_sums import draw
from pricecast.llm.texts import row_key, word_count
from pricecast.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows

LEAVES = [
    ("en", "blog", 1000),
    ("en", "forum", 50),
    ("de", "blog", 400),
    ("en", "novel", 5000),
]
MIXTURE_CONFIG = {
    "domains": {"blog": "web", "forum": "web", "novel": "books"},
    "domain_weights": {"web": 3, "books": 1},
    "lang_weights": {"en": 2, "de": 1},
    "max_epochs": 1,
}


@pytest.mark.parametrize(
    ("budget", "quotas"),
    [
        pytest.param(120, [30, 30, 30, 30], id="no shortage"),
        pytest.param(1200, [550, 50, 300, 300], id="a sibling source makes it up"),
        pytest.param(1800, [900, 50, 400, 450], id="a sibling language makes it up"),
        pytest.param(4000, [1000, 50, 400, 2550], id="another domain makes it up"),
        pytest.param(9999, [1000, 50, 400, 5000], id="nothing can make it up"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, quotas):
    token_counts = create_small_df(
        spark, LEAVES, "lang string, source string, tokens long"
    )
    allocated = allocate_budget(
        token_counts, MixtureConfig(**MIXTURE_CONFIG, budget=budget)
    ).drop("domain")
    assert_rows(
        allocated, [(*leaf, quota) for leaf, quota in zip(LEAVES, quotas, strict=True)]
    )


def test_samples_each_source_across_epochs_up_to_token_quota(spark, no_broadcasts):
    sources = ["hot"] * 300 + ["scarce"] * 40 + ["banned"] * 20
    docs = documents(
        spark,
        [(n, generate_text(1 + n % 9, n), "en", s) for n, s in enumerate(sources)],
    )
    config = MixtureConfig(source_weights={"banned": 0}, budget=900, max_epochs=3)
    expected = []
    for source in ("hot", "scarce"):
        cumulative_tokens = 0
        for epoch in range(3):
            sort_key = draw(config.seed, lit(epoch), xxhash64(row_key()))
            shuffled = docs.filter(col("source") == source).orderBy(sort_key)
            for doc_id, num_tokens in collect_rows(
                shuffled.select("doc_id", word_count())
            ):
                expected += [(doc_id, epoch)] * (
                    cumulative_tokens + num_tokens / 2 <= 450
                )
                cumulative_tokens += num_tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_rows(mix_sources(docs, config).select("doc_id", "epoch"), expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, MixtureConfig(budget=10**9, max_epochs=2))
    zero_token_groups = [(None, "a"), ("south", None)]
    rows = [row for row in edge_case_rows() if row[2:] not in zero_token_groups]
    assert Counter(
        collect_rows(mixed.select(*odd_docs.columns[:4], "tokens", "epoch"))
    ) == Counter((*row, "extra", epoch) for row in rows for epoch in (0, 1))
    assert mix_sources(no_docs, MixtureConfig()).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"lang_weights": {"en": -1}}, {"budget": -1}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)
