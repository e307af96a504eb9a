"""CSV parsing for files whose column layouts may differ.

Spark's CSV reader and ``from_csv`` bind fields to one schema by position, so they cannot read
deliveries with different headers. Fields may be quoted but must not contain line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from pricecast.functions.arrays import filter_names
from pricecast.functions.parsing import FIELDS

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
LINE_COLUMNS = ("symbol", *FIELDS)


def is_filled(line: Column) -> Column:
    return trim(line) != ""


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines, stripping the byte-order mark and line endings."""
    return F.filter(split(regexp_replace(content, "\\A\ufeff", ""), "\r?\n"), is_filled)


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Lines without quotes skip the regex."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header line into column names; a missing header yields a single empty name."""
    return transform(split_fields(coalesce(header, lit(""))), unquote)


def bad_columns(header: Column) -> Column:
    """Return the required columns missing or duplicated in a parsed header; empty if valid."""
    return filter_names(
        FIELDS, lambda n: size(header) - size(array_remove(header, n)) != 1
    )


def field_positions(header: Column) -> Column:
    """Return a struct with the index of each of ``LINE_COLUMNS`` in a header, or -1 if absent."""
    positions = [
        (array_position(header, n) - 1).cast("int").alias(n) for n in LINE_COLUMNS
    ]
    return struct(*positions)


def extract_fields(fields: Column, positions: Column) -> Column:
    """Return a struct with the text of each of ``LINE_COLUMNS``, or null if empty or absent."""
    values = {name: unquote(get(fields, positions[name])) for name in LINE_COLUMNS}
    return struct(
        *[nullif(value, lit("")).alias(name) for name, value in values.items()]
    )
