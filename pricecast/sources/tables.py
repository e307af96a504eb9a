"""Versioned Parquet tables that tolerate interrupted and retried writes.

``mode("overwrite")`` deletes a table before its replacement exists, and ``mode("append")``
duplicates rows on a retry. Instead, each write goes to a new directory and then commits a numbered
JSON manifest listing the directories that make up the table. Nothing is ever deleted. A table
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructField, StructType

from pricecast.sources.frames import as_schema, create_small_df
from pricecast.sources.workspace import new_scratch_path

# This many directories at the same compaction level are compacted into one, so n writes leave
# about log n directories and each row is rewritten about log n times.
FOLDERS_PER_FOLD = 16


class Journal:
    """An append-only log of JSON records, numbered from 1, on any Spark-writable file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._seen = 0

    def __len__(self) -> int:
        """Count records by exponential search; contiguous numbering avoids a directory listing."""
        step = 1
        while not self._is_absent(self._seen + step):
            self._seen, step = self._seen + step, 2 * step
        search_range = range(self._seen + 1, self._seen + step)
        self._seen += bisect_left(search_range, True, key=self._is_absent)
        return self._seen

    def __iter__(self) -> Iterator[dict]:
        return map(self.read, range(1, len(self) + 1))

    def read(self, number: int | None = None) -> dict | None:
        """Return a record by number, defaulting to the latest, or None if there is none yet."""
        number = len(self) if number is None else number
        if number == 0:
            return None
        stream = self._files.open(self._record(number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, record: dict) -> None:
        """Append a record atomically."""
        temp_path = self._path(self._folder, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._record(len(self) + 1)):
            raise RuntimeError(f"another job is writing to {self._folder}")

    def _is_absent(self, number: int) -> bool:
        return not self._files.exists(self._record(number))

    def _record(self, number: int):
        return self._path(self._folder, f"{number:010d}.json")


class Table:
    """A versioned Parquet table. ``key`` names the columns that ``upsert`` matches on.

    A write may include an increasing ``batch`` ID. Batches that are already committed are skipped,
    so replaying a step or micro-batch is idempotent. A table retains its ``partition_by`` columns
    across writes; if they are part of the key, filters on them prune partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._versions = Journal(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the number of committed writes."""
        return len(self._versions)

    def exists(self) -> bool:
        return self.version() > 0

    def last_batch(self) -> int | None:
        return self._state()["batch"]

    def has_batch(self, batch: int | None) -> bool:
        last_batch_id = None if batch is None else self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        manifest = self._versions.read(version)
        if manifest is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        df = self._scan(manifest, manifest["base"])
        if manifest["changes"]:
            changed_keys = self._scan(manifest, manifest["changes"]).select(
                *manifest["key"]
            )
            latest_changes = self._newest_changes(manifest, manifest["changes"])
            upserts = latest_changes.filter(~col("_removed")).select(*schema.names)
            df = df.join(changed_keys, manifest["key"], "anti").unionByName(upserts)
        return df.select(*schema.names)

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if none exists, so that it can be read before any rows arrive."""
        if not self.exists():
            self._publish(as_schema(schema), [], [], None)
        return self

    def replace(
        self, df: DataFrame, batch: int | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        if not self.has_batch(batch):
            partition_by = list(partition_by) or self._state().get("partition_by", [])
            data_dirs = [self._write(df, partition_by)]
            self._publish(df.schema, data_dirs, [], batch, partition_by=partition_by)
        return self.read()

    def read_or_build(
        self, build_fn: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, building it with ``build_fn`` only if no earlier run has committed it."""
        return (
            self.read()
            if self.exists()
            else self.replace(build_fn(), partition_by=partition_by)
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        if not self.has_batch(batch):
            manifest = self._state()
            data_dirs = self._extended(manifest, manifest["base"], df, self._scan)
            self._publish(df.schema, data_dirs, manifest["changes"], batch)

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows by key, writing only those rows.

        Keys that are listed in ``replacing`` but missing from ``df`` are deleted.
        """
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key")
        if self.has_batch(batch):
            return
        changes = df.withColumn("_removed", lit(False))
        if replacing is not None:
            changes = changes.join(replacing.select(*self.key), self.key, "full")
            changes = changes.fillna({"_removed": True})
        manifest = self._state()
        changes = changes.withColumn("_version", lit(self.version() + 1))
        data_dirs = self._extended(
            manifest, manifest["changes"], changes, self._newest_changes
        )
        self._publish(df.schema, manifest["base"], data_dirs, batch)

    def compact(self) -> None:
        """Rewrite the table as a single plain Parquet directory to minimize read cost."""
        self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the latest version's data directories. Any others only serve older versions."""
        manifest = self._state()
        return [
            f"{self.path}/{data_dir}"
            for data_dir in manifest["base"] + manifest["changes"]
        ]

    def _state(self) -> dict:
        return self._versions.read() or {"base": [], "changes": [], "batch": None}

    def _scan(
        self, manifest: dict, data_dirs: list[str], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*StructType.fromJson(manifest["schema"]), *extra_fields])
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        if not paths:
            return create_small_df(self.spark, [], schema)
        read_parquet = self.spark.read.schema(schema).parquet
        # Partition discovery only supports one root path at a time.
        dfs = (
            map(read_parquet, paths)
            if manifest.get("partition_by")
            else [read_parquet(*paths)]
        )
        return reduce(DataFrame.unionByName, dfs)

    def _newest_changes(self, manifest: dict, data_dirs: list[str]) -> DataFrame:
        latest_first = Window.partitionBy(*manifest["key"]).orderBy(desc("_version"))
        return (
            self._scan(
                manifest, data_dirs, *as_schema("_removed boolean, _version int")
            )
            .withColumn("_age", row_number().over(latest_first))
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _extended(
        self,
        manifest: dict,
        data_dirs: list[str],
        df: DataFrame,
        merge_fn: Callable[..., DataFrame],
    ) -> list[str]:
        """Compact ``data_dirs`` as needed, write ``df`` and return the updated directory list."""
        partition_by = manifest.get("partition_by", [])
        while len(recent_dirs := data_dirs[-FOLDERS_PER_FOLD:]) == FOLDERS_PER_FOLD:
            if _count_compactions(recent_dirs[0]) != _count_compactions(
                recent_dirs[-1]
            ):
                break
            compacted_dir = self._write(
                merge_fn(manifest, recent_dirs),
                partition_by,
                _count_compactions(recent_dirs[0]) + 1,
            )
            data_dirs = [*data_dirs[:-FOLDERS_PER_FOLD], compacted_dir]
        return [*data_dirs, self._write(df, partition_by)]

    def _write(self, df: DataFrame, partition_by: list[str], folds: int = 0) -> str:
        data_dir = (
            f"data-{self.version() + 1:06d}-{uuid.uuid4().hex[:12]}" + "-folded" * folds
        )
        df.write.parquet(f"{self.path}/{data_dir}", partitionBy=partition_by or None)
        return data_dir

    def _publish(
        self, schema: StructType, base: list, changes: list, batch: int | None, **layout
    ) -> None:
        manifest = (
            self._state() | layout | {"schema": schema.jsonValue(), "key": self.key}
        )
        batch = manifest["batch"] if batch is None else batch
        self._versions.add(
            manifest | {"base": base, "changes": changes, "batch": batch}
        )


class Outputs:
    """The output directory for a job's tables. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark))

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", key)

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{name}")

    def resume(self, **settings) -> Outputs:
        """Record the first run's settings, and raise if the job is resumed with different ones.

        Include a ``fingerprint`` of the input so that stale results are not reused for new data.
        """
        journal = self.journal("settings")
        recorded, settings = journal.read(), json.loads(
            json.dumps(settings, default=str)
        )
        if recorded is None:
            journal.add(settings)
        elif mismatched := [
            k for k in recorded | settings if recorded.get(k) != settings.get(k)
        ]:
            raise ValueError(
                f"{self.folder} holds a run with other settings or input ({', '.join(mismatched)}); "
                "use a new folder"
            )
        return self


def _count_compactions(folder: str) -> int:
    return folder.count("-folded")
