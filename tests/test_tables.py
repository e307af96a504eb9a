from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from pricecast.sources import tables
from pricecast.sources.frames import create_small_df
from pricecast.sources.tables import Journal, Outputs, Table
from pricecast.sources.workspace import get_checkpoint_dir
from tests.support import assert_rows


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, ["id"])


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, "id int, name string")


def test_replace_retains_previous_versions(table, frame):
    table.replace(frame((1, "old")))
    assert_rows(table.replace(frame((2, "new"))), [(2, "new")])
    assert_rows(table.read(version=1), [(1, "old")])


def test_failed_write_leaves_table_unchanged(table, frame):
    stored_df = table.replace(frame((1, "kept")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            stored_df.withColumn("name", raise_error("broken").cast("string"))
        )
    assert_rows(table.read(), [(1, "kept")])


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id, name in [(0, "a"), (0, "replayed"), (1, "b"), (0, "stale")]:
        table.append(frame((batch_id, name)), batch_id)
    table.compact()
    table.append(frame((1, "replayed")), 1)
    assert_rows(table.read(), [(0, "a"), (1, "b")])


def test_incremental_and_full_compaction_preserve_upserts_and_deletes(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_FOLD", 2)
    table.replace(frame((1, "a"), (2, "b"), (3, "c")))
    table.upsert(frame((1, None), (4, "d")), replacing=frame((1, ""), (2, ""), (3, "")))
    table.upsert(frame((3, "back")))
    table.upsert(frame((4, "newer")))
    expected = [(1, None), (3, "back"), (4, "newer")]
    assert_rows(table.read(), expected)
    assert len(table.folders()) == 3

    table.compact()
    assert_rows(spark.read.parquet(*table.folders()), expected)


def test_appended_folders_are_compacted_incrementally(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_FOLD", 3)
    for batch_id in range(10):
        table.append(frame((batch_id, "a")), batch_id)
    assert len(table.folders()) == 2
    assert_rows(table.read(), [(batch_id, "a") for batch_id in range(10)])


def test_writes_and_compaction_preserve_partitioning(spark, table, frame):
    table.replace(frame((1, "a"), (2, "b")), partition_by=["name"])
    reopened = Table(spark, table.path, table.key)
    reopened.append(frame((3, "a")))
    reopened.upsert(frame((2, "a"), (4, "b")))
    reopened.compact()
    (folder,) = table.folders()
    assert_rows(spark.read.parquet(f"{folder}/name=a"), zip([1, 2, 3]))


def test_reopened_journal_finds_latest_record(spark, out_dir):
    for record_count in range(20):
        assert len(Journal(spark, out_dir)) == record_count
        Journal(spark, out_dir).add({"number": record_count})


def test_empty_partitioned_table_preserves_schema(table, frame):
    stored_df = table.replace(frame(), partition_by=["id"])
    assert (stored_df.dtypes, stored_df.count()) == (frame().dtypes, 0)


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_resume_rejects_changed_settings(spark, out_dir):
    Outputs(spark, out_dir).resume(k=7, sizes=(1, 2)).resume(k=7, sizes=(1, 2))
    with pytest.raises(ValueError, match="other settings"):
        Outputs(spark, out_dir).resume(k=8, sizes=(1, 2))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
