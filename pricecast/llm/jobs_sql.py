"""Brute-force DuckDB reference queries for the corpus job columns that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _covered_words_cte(window_size: int, partition_by: str) -> str:
    """Build the ``covered`` CTE: word positions in windows that repeat within a partition."""
    return f"""
texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {window_size}),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + {window_size})) AS place FROM repeated)"""


REPEATED_PASSAGES = f"""
WITH {_covered_words_cte(35, "passage")},
rest AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)"""

QUALITY_COUNTS = rf"""
WITH {_covered_words_cte(8, "doc_id, passage")},
counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)"""
