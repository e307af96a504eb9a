"""Parsing and validation of date and price strings.

A field is *valid*, *missing* (no value provided) or *malformed* (provided but unparseable).
Leading and trailing spaces are ignored.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from pricecast.functions.prices import PRICES

FIELDS = ("date", *PRICES)

# Spark's casts alone are too lenient: they accept "2021-03", "2021-03-04 x", "1.5d" and "inf".
DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *+\z"
PRICE_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_trade_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; return null if it is invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def is_price(text: Column) -> Column:
    """True for a decimal or scientific number that is finite as a double, else false or null."""
    # Fast path: the cast alone is strict enough if the text starts with 1-9 and ends with a digit.
    skip_regex = (text >= "1") & (text < ":") & text.substr(-1, 1).between("0", "9")
    return (skip_regex | text.rlike(PRICE_PATTERN)) & (
        F.abs(text.try_cast("double")) < math.inf
    )


def parse_price(text: Column) -> Column:
    """Parse a price as a double; return null if it is invalid."""
    return when(is_price(text), text.try_cast("double"))


def parse_field(name: str) -> Column:
    return parse_trade_date(col(name)) if name == "date" else parse_price(col(name))


def is_valid(name: str) -> Column:
    if name == "date":
        return parse_trade_date(col(name)).isNotNull()
    return is_price(col(name)).eqNullSafe(True)


def is_missing(name: str, row: Column | None = None) -> Column:
    """True if the field is null, blank or a NaN price. Reads it from ``row`` if provided."""
    text = trim(coalesce(name if row is None else row[name], lit("")))
    return text == "" if name == "date" else lower(text).isin("", "nan")


def is_malformed(*names: str) -> Column:
    """True if any of the text fields is neither valid nor missing."""
    return reduce(or_, (~is_valid(name) & ~is_missing(name) for name in names))
