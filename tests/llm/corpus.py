"""Small test corpora. All text is synthetic."""

import random
import re

from pricecast.sources.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": ["sk", "or", "vik", "ø", "und", "hei", "fj", "ald"],
    "south": ["ma", "ri", "ña", "lo", "cé", "zu", "qui", "ta"],
    "east": ["жи", "ко", "ра", "ты", "на", "вел", "шу", "до"],
}
# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "shard slot epoch score predicted lang_pred kept n_words n_removed fingerprint count row key "
    "total before draw locator digest leaf tokens spans group _salt _range _metadata"
).split()


def generate_text(num_words, seed, lang="north"):
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    """Build a three-partition DataFrame from row tuples or plain texts (assigned IDs from 0)."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "north", "a")
        for n, row in enumerate(rows)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def edge_case_rows():
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows/IDs."""
    return [
        (1, None, "north", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "south", None),
        (4, "One", None, None),
        (5, generate_text(30_000, 5), "north", "b"),
        (6, "x" * 50_000, "south", "b"),
        (7, generate_text(60, 7, "south"), "south", "a"),
        (7, generate_text(60, 7, "south"), "south", "a"),
        (8, generate_text(50, 8), "north", "a"),
        (8, generate_text(50, 9), "north", "b"),
        (None, generate_text(40, 10), "north", "a"),
        (None, None, None, None),
        (-9, "Ünï CÖDE spaces\x1c\x85 don't\x00split 😀 ΟΔΟΣ İ é", "south", ""),
        (2**62, "12 34 ?!", "north", "a"),
    ]
