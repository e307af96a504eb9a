"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pricecast.sources.catalog import SCHEMAS
from pricecast.sources.frames import as_schema
from pricecast.sources.tables import Table

NAN, INF = math.nan, math.inf


def sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(number: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=int(number))


def timestamp_at_minute(number: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(minutes=int(number))


def write_rows(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to Parquet with the named table's schema. ``price_rows`` adds a trailing symbol."""
    schema = as_schema(
        SCHEMAS[name] + (", symbol string" if name == "price_rows" else "")
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if os.path.exists(path := f"{data_dir}/{name}.parquet"):
                conn.read_parquet(path).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Doubles may differ in the ninth decimal place."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_rows(collect_rows(actual), collect_rows(expected))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not _is_inexact(value)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_inexact(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_is_inexact, value))
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1.5e-9)
    return got == wanted


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table_name: str, write: int = 1) -> Iterator[None]:
    """Inject a crash just before the table's n-th write commits and expect the job to fail."""
    original_publish = Table._publish
    write_counter = itertools.count(1)

    def publish_or_crash(table: Table, schema, base, changes, batch, **layout) -> None:
        if (
            table.path.endswith(f"/{table_name}")
            and (base or changes)
            and next(write_counter) == write
        ):
            raise SimulatedCrash("stopped on purpose")
        original_publish(table, schema, base, changes, batch, **layout)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_publish", publish_or_crash)
        yield
