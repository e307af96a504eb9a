import pytest
from pyspark.sql.functions import length

from pricecast.llm import locators
from pricecast.llm.exact_dedup import ExactDuplicateIndex, drop_exact_duplicates
from tests.llm.corpus import documents
from tests.support import assert_rows

TEXTS = [
    "ab c",
    "a\tb\nc",
    "a b\x0bc",
    "abc",
    "ABC",
    "a bc",
    None,
    "",
    "\r\x0c",
    "é  ",
    "  é",
]
EXPECTED_DEDUP_ROWS = [
    *[(n, 1, 4, n == 1) for n in range(4)],
    (4, 4, 1, True),
    (5, 5, 1, True),
    *[(n, 8, 3, n == 8) for n in (6, 7, 8)],
    *[(n, 9, 2, n == 9) for n in (9, 10)],
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends documents and ingests them with a new index on shared state."""

    def append_and_ingest(docs, **options):
        docs.write.mode("append").parquet(f"{tmp_path}/docs")
        return ExactDuplicateIndex(
            spark, f"{tmp_path}/docs", f"{tmp_path}/state", **options
        ).ingest()

    return append_and_ingest


def verdicts(index):
    return index.verdicts().select("doc_id", "keep_id", "group_size", "kept")


def test_state_persists_across_batches_and_restarts(spark, arrive, tmp_path):
    docs = documents(spark, TEXTS)
    initial_index = arrive(docs.filter("doc_id in (0, 3, 6)"), bytes_per_batch=1)
    assert_rows(
        verdicts(initial_index), [(0, 0, 2, True), (3, 0, 2, False), (6, 6, 1, True)]
    )
    index = arrive(docs.filter("doc_id not in (0, 3, 6)"))
    assert_rows(verdicts(index), EXPECTED_DEDUP_ROWS)
    assert "RocksDB" in (tmp_path / "state/counting/offsets/0").read_text()

    # Delete the last commit log entry so Spark treats that batch as interrupted and replays it.
    commits_dir = tmp_path / "state/counting/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    assert_rows(verdicts(index.ingest()), EXPECTED_DEDUP_ROWS)


def test_resolves_hash_collisions_by_comparing_bytes(spark, arrive, no_broadcasts):
    index = arrive(documents(spark, TEXTS), digest=lambda content: length(content) % 2)
    assert_rows(verdicts(index), EXPECTED_DEDUP_ROWS)


def test_raises_when_ingested_files_are_missing(spark, arrive, tmp_path):
    arrive(documents(spark, ["same"]))
    first_batch_files = list((tmp_path / "docs").glob("*.parquet"))
    index = arrive(documents(spark, ["same"]))
    for path in first_batch_files:
        path.unlink()
    with pytest.raises(RuntimeError, match="lost ingested rows"):
        index.verdicts()


def test_deduplicates_skewed_group_to_one_row(
    spark, arrive, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(locators, "BITMAPS_PER_WAVE", 2)
    index = arrive(
        documents(spark, [f"own {n}" if n % 3 else "shared" for n in range(300)])
    )
    unique_doc_ids = [n for n in range(300) if n % 3]
    assert_rows(index.kept_documents().select("doc_id"), zip([0, *unique_doc_ids]))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows(
        deduplicated.select("doc_id"), zip([3, 4, 5, 6, 7, 8, 8, None, -9, 2**62])
    )
    assert drop_exact_duplicates(no_docs).isEmpty()
