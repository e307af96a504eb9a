"""Rule-based quality filtering with adaptive thresholds per language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pricecast.llm.sketches import build_sketches, merge_sketches, quantiles
from pricecast.llm.texts import map_texts, word_windows
from pricecast.operators.skew import broadcast_if_small
from pricecast.sources.workspace import checkpoint_to_parquet

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capital_words",
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of two counts, based on its group's interquartile range (IQR).

    Most ratios are 0 in most texts, which makes the IQR 0. ``least_spread`` is a floor on the IQR,
    so that a single symbol does not make a text an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.01),
    QualityRule("digits", "n_digits", "word_chars", 0.08),
    QualityRule("capitals", "n_capital_words", "n_words", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeats", "n_repeat_words", "n_words", 0.08),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_factor: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return each row's ``doc_id, lang, source``, ``COUNTS`` and ``apply_limits`` results.

    Each text is read once, in full. Limits are computed from all rows of ``docs``, including
    duplicates. A null or wordless text has counts of 0 and fails the base checks, and a null
    language or source forms its own group. Duplicate rows are preserved, other columns are ignored,
    and empty input yields no rows.
    """
    doc_stats = checkpoint_to_parquet(
        with_counts(docs.select("doc_id", "lang", "source", "text")).drop("text")
    )
    limits = compute_adaptive_limits(
        sketch_ratios(doc_stats, rules), rules, iqr_factor, min_docs
    )
    return apply_limits(doc_stats, limits, rules)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_factor: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return the rows ``quality_report`` keeps, computing counts twice to avoid shuffling texts."""
    doc_stats = with_counts(
        docs.select("lang", "source", "text", struct("*").alias("row"))
    )
    limits = compute_adaptive_limits(
        sketch_ratios(doc_stats, rules), rules, iqr_factor, min_docs
    )
    return apply_limits(doc_stats, limits, rules).filter("kept").select("row.*")


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns; all are 0 for a null or wordless text."""
    counts = map_texts(count_text, ", ".join(f"{name} long" for name in COUNTS))
    packed = docs.drop(*COUNTS).select(struct("*").alias("row"), counts.alias("counts"))
    return packed.select("row.*", "counts.*")


def sketch_ratios(
    doc_stats: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``, mergeable across runs."""
    ratios = create_map(
        *(col for rule in rules for col in (lit(rule.name), rule.value))
    )
    values = doc_stats.select("lang", "source", explode(ratios).alias("rule", "value"))
    return build_sketches(values, ["lang", "source", "rule"], "value")


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_factor: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return Tukey fences as ``(lang, source, rule, low, high)``.

    The fences lie ``iqr_factor`` IQRs beyond the quartiles. A source with fewer than ``min_docs``
    texts in a language falls back to the language-wide limits, computed from the merged sketches of
    all sources in that language.
    """
    quartiles = {"lower": 0.25, "upper": 0.75}
    source_keys = ["lang", "source", "rule"]
    lang_keys = ["lang", "rule"]
    sketches = checkpoint_to_parquet(merge_sketches(sketches, source_keys))
    join_key = struct(*lang_keys).alias("language")
    source_quartiles = quantiles(sketches, source_keys, quartiles).select(
        join_key,
        "source",
        when(F.col("n") >= min_docs, struct(*quartiles)).alias("own"),
    )
    lang_quartiles = quantiles(
        merge_sketches(sketches, lang_keys), lang_keys, quartiles
    ).select(join_key, struct(*quartiles).alias("pooled"))
    q1, q3 = (coalesce("own", "pooled")[quartile] for quartile in quartiles)
    min_iqr = coalesce(
        *(when(F.col("rule") == rule.name, rule.least_spread) for rule in rules)
    )
    margin = iqr_factor * greatest(q3 - q1, min_iqr)
    two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    low = when(two_sided, q1 - margin)
    high = q3 + margin
    return (
        source_quartiles.join(broadcast_if_small(lang_quartiles), "language")
        .select("language.*", "source", "own", "pooled")
        .select(*source_keys, low.alias("low"), high.alias("high"))
    )


def apply_limits(
    doc_stats: DataFrame, limits: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules``, the names of the violated rules.

    Regardless of its group, a text fails the base checks if it has fewer than ``MIN_WORDS`` words
    or more than ``MAX_REPEAT_PERCENT`` of them in repeated n-grams. It is kept if it passes the
    base checks and violates no rule. Limits are inclusive, and any value passes in a group that has
    no limits.
    """
    group_key = struct("lang", "source").alias("group")
    entry = struct("rule", struct("low", "high"))
    group_limits = limits.groupBy(group_key).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    packed = doc_stats.drop("base_failed", "kept", "broken_rules").select(
        group_key,
        struct("*").alias("row"),
        struct(*(rule.value.alias(rule.name) for rule in rules)).alias("values"),
        base_failed.alias("base_failed"),
    )

    def flag_violation(rule: QualityRule) -> Column:
        value = F.col("values")[rule.name]
        limit = try_element_at("limits", lit(rule.name))
        return when((value < limit["low"]) | (value > limit["high"]), rule.name)

    violations = array_compact(array(*map(flag_violation, rules)))
    return packed.join(
        broadcast_if_small(group_limits, size("limits")), "group", "left"
    ).select(
        "row.*",
        "base_failed",
        (~F.col("base_failed") & (size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNTS`` of one text. Blank lines are not counted."""
    words = text.split()
    normalized = b" ".join(words).decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(normalized) - max(len(words) - 1, 0),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, DIGITS)),
        sum(map(str.isupper, normalized.split(" "))),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_counts = Counter(word_windows(words, REPEAT_WINDOW))
    if len(ngram_counts) > len(words) - REPEAT_WINDOW:
        return 0
    num_repeated = prev_end = 0
    for start, ngram in enumerate(word_windows(words, REPEAT_WINDOW)):
        if ngram_counts[ngram] > 1:
            num_repeated += start + REPEAT_WINDOW - max(start, prev_end)
            prev_end = start + REPEAT_WINDOW
    return num_repeated
