"""Exact train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, unhex, when
from pyspark.sql.types import DateType

from pricecast.operators.ordering import with_position
from pricecast.validation import require_positive_ints

SEED = 23
TEST_FRACTION = 0.2


def is_train() -> Column:
    return col("split") == "train"


def is_test() -> Column:
    return col("split") == "test"


def is_daily(df: DataFrame, id_col: str) -> bool:
    """Return whether ``id_col`` is a date column, which limits each group to one row per day."""
    return isinstance(df.schema[id_col].dataType, DateType)


def random_split(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, marking exactly ``ceil(test_share * n)`` random rows per group as 'test'.

    Unlike ``randomSplit``, the result depends only on the seed and the row IDs.
    """
    split = _split(col("idx"), test_share)
    return _with_random_position(df, id_col, keys, seed).select(
        *df.columns, split.alias("split")
    )


def assign_random_folds(
    df: DataFrame, id_col: str, keys: Sequence[str], folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigning each group's rows to folds round-robin in random order."""
    require_positive_ints(folds=folds)
    fold = (col("idx") % folds).cast("int")
    return _with_random_position(df, id_col, keys, seed).select(
        *df.columns, fold.alias("fold")
    )


def chrono_split(series: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``, marking the last ``ceil(test_share * n)`` rows of each series as 'test'.

    Requires the ``idx`` and ``n`` columns.
    """
    return series.withColumn("split", _split(col("n") - 1 - col("idx"), test_share))


def _with_random_position(
    df: DataFrame, id_col: str, keys: Sequence[str], seed: int
) -> DataFrame:
    sort_key = unhex(md5(concat(lit(f"{seed}|"), col(id_col).cast("string"))))
    is_daily_series = is_daily(df, id_col)
    return with_position(
        df.withColumn("_draw", sort_key), keys, ["_draw", id_col], is_daily_series
    )


def _split(position: Column, test_share: float) -> Column:
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share!r}")
    # Use integer arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
    fraction = Fraction(test_share).limit_denominator(1_000_000)
    is_test_row = position * fraction.denominator < col("n") * fraction.numerator
    return when(is_test_row, "test").otherwise("train")
