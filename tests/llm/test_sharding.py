from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricecast.llm import repeats
from pricecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_rows, collect_rows

SIZES = {"hot": 700, "warm": 211, None: 90, "rare": 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "same", "north", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(sharded, num_shards):
    assignments = collect_rows(sharded.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_preserves_source_proportions_in_every_shard_and_prefix(docs):
    sharded = assign_shards(docs, 7)
    assert_balanced_and_contiguous(sharded, 7)
    source_counts = Counter()
    for n, (source,) in enumerate(
        collect_rows(sharded.orderBy("shard", "slot").select("source")), 1
    ):
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - n * size / 1004) < 2.5
            for name, size in SIZES.items()
        )
    for _, source, count in collect_rows(sharded.groupBy("shard", "source").count()):
        assert abs(count - SIZES[source] / 7) < 2.5


def test_order_depends_on_seed_not_partitioning(docs, setting, no_broadcasts):
    baseline = collect_rows(assign_shards(docs, 4))
    setting("spark.sql.shuffle.partitions", "7")
    assert_rows(assign_shards(docs.repartition(5), 4), baseline)
    assert len(set(collect_rows(assign_shards(docs, 4, seed=1))) & set(baseline)) < 30


def test_distributes_single_row_sources_across_shards(spark):
    rows = [(n, "", "north", f"site {n}" if n % 2 else "hot") for n in range(800)]
    single_row_sources = assign_shards(documents(spark, rows), 4).filter(
        "source != 'hot'"
    )
    assert all(
        70 < count < 130
        for _, count in collect_rows(single_row_sources.groupBy("shard").count())
    )


def test_distributes_heavily_duplicated_row_across_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_COPIES", 30)
    rows = [(n % 2 * n, "text", "north", "a") for n in range(800)]
    sharded = assign_shards(documents(spark, rows), 4)
    assert_rows(sharded.drop("shard", "slot"), rows)
    duplicates_per_shard = sharded.filter("doc_id = 0").groupBy("shard").count()
    assert all(70 < count < 130 for _, count in collect_rows(duplicates_per_shard))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, 16)
    assert_balanced_and_contiguous(sharded, 16)
    assert_rows(
        sharded.select(*odd_docs.columns[:4], "total"),
        [(*r, "extra") for r in edge_case_rows()],
    )
    assert assign_shards(no_docs, 16).isEmpty()


def test_writes_shards_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(502)]
