"""Text column expressions and UDF helpers for processing text with NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Uses exactly the same whitespace characters as ``bytes.split`` and Arrow's ASCII kernels.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

BatchFunction = Callable[[pa.Array], Sequence | pa.Array]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def row_key() -> Column:
    """Return a join key that works even if ``doc_id`` is null or shared by different texts."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("content"))


def is_held_out(folds: int, remainder: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % folds == remainder``. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(remainder)


def word_hashes(text: bytes) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_windows(words: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(length)), strict=False)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless it is already configured.

    Text processing uses many times the input size in memory. Spark reads the limit only at
    execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    make_batch_func: Callable[[], BatchFunction], return_type: str, column: Column
) -> Column:
    """Map a column's Arrow batches with a function that ``make_batch_func`` creates per task."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = make_batch_func()
        for batch in batches:
            result = batch_func(batch)
            yield (
                result if isinstance(result, pa.Array) else pa.array(result, arrow_type)
            )
        # Python workers are reused across tasks, so release memory before going idle.
        batch_func = result = None
        pa.default_memory_pool().release_unused()

    udf = arrow_udf(apply_to_batches, data_type)
    # Marked nondeterministic only so Catalyst does not copy the UDF into filters and run it twice.
    return udf.asNondeterministic()(column)


def map_texts(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply a function to the UTF-8 bytes of every text, in Arrow batches."""

    def apply_to_texts(texts: pa.Array) -> list:
        return [func(text.as_py()) for text in texts]

    return map_batches(lambda: apply_to_texts, return_type, text_bytes())
