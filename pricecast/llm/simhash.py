"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from pricecast.llm.components import connected_components
from pricecast.llm.covering import find_similarity_edges
from pricecast.llm.texts import map_texts, row_key, word_windows
from pricecast.operators.ordering import first_per_group
from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint_to_parquet
from pricecast.validation import require_positive_ints

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a wordless text has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(b" ".join, word_windows(words, min(shingle_words, len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search. Null and wordless texts have fingerprint 0 and
    are matched like any other. ``component_id`` is null only if every id in the group is null.
    Texts are hashed in full, duplicate rows are preserved, other columns are ignored, and empty
    input yields no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if that id is duplicated.

    Groups are defined by ``near_duplicate_groups``. All columns are preserved, regardless of their
    names.
    """
    # List only dropped or duplicated keys, which keeps most of the corpus out of the lookup table.
    duplicate_keys = broadcast_if_small(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", (col("key") == col("first")).alias("stays"))
        .count()
        .filter("not stays or count > 1")
    )
    keyed = docs.select(row_key().alias("key"), struct("*").alias("row"))
    unique_docs = keyed.join(duplicate_keys, "key", "anti").select("row.*")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_docs = keyed.join(duplicate_keys.filter("stays"), "key", "semi")
    tied_docs = tied_docs.withColumn("tie", xxhash64(col("row").cast("string")))
    return unique_docs.union(
        first_per_group(tied_docs, ["key"], ["tie"], 1).select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    require_positive_ints(shingle_words=shingle_words)
    simhash = map_texts(lambda text: fingerprint(text, shingle_words), "long")
    hashed = checkpoint_to_parquet(
        docs.select(row_key().alias("key"), simhash.alias("fingerprint"))
    )
    edges = find_similarity_edges(
        checkpoint_to_parquet(hashed.select("fingerprint").distinct()), max_distance
    )
    roots = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    with_root = hashed.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("first")
    groups = (
        with_root.groupBy("root")
        .agg(min_key, count("*").alias("size"))
        .filter("size > 1")
    )
    return with_root.join(broadcast_if_small(groups), "root", "left").select(
        "key", "fingerprint", coalesce("first", "key").alias("first")
    )
