"""Document-level word, character and line statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

_NGRAMS_SQL = f"""
    transform(
        slice(words, {REPEAT_WINDOW}, size(words)),
        (last, at) -> concat_ws(' ', {", ".join(f"words[at + {n}]" for n in range(REPEAT_WINDOW))}))
"""
# Sort to make equal n-grams adjacent. Skip the sort in the common case of no duplicates.
_SORTED_NGRAMS_SQL = """
    CASE WHEN size(array_distinct(windows)) < size(windows)
    THEN sort_array(transform(windows, (words, at) -> struct(words, at))) ELSE array() END
"""
_REPEAT_STARTS_SQL = """
    sort_array(filter(
        sorted, (own, n) -> own.words IN (get(sorted, n - 1).words, get(sorted, n + 1).words)).at)
"""
_REPEATED_WORD_COUNT_SQL = f"""
    aggregate(
        transform(starts, (at, n) -> least({REPEAT_WINDOW}, at - get(starts, n - 1))),
        0L,
        (sum, words) -> sum + words)
"""


def compute_text_statistics(
    documents: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the following counts (0 if ``text`` is null).

    - ``n_words``: words, split on ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols``, ``n_capitals``, ``n_others``: markup symbols, uppercase letters, non-letters.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_echoes``: words equal to the preceding word.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    # Strip lowercase letters and whitespace first so the other regexes have less to scan.
    non_lowercase = F.regexp_replace(text, rf"[a-z{_WHITESPACE_CHARS}\p{{Ll}}]+", "")
    counts_df = documents.select(
        *passthrough_cols,
        words.alias("words"),
        lines.alias("lines"),
        non_lowercase.alias("unusual"),
    ).selectExpr(
        *passthrough_cols,
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(unusual, r'{_SYMBOL_PATTERN}')) AS n_symbols",
        r"bigint(regexp_count(unusual, r'\p{Lu}')) AS n_capitals",
        r"bigint(regexp_count(unusual, r'[^\p{L}\p{M}]')) AS n_others",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "bigint(size(filter(words, (word, at) -> word = get(words, at - 1)))) AS n_echoes",
        f"{_NGRAMS_SQL} AS windows",
    )
    return (
        counts_df.withColumn("sorted", F.expr(_SORTED_NGRAMS_SQL))
        .withColumn("starts", F.expr(_REPEAT_STARTS_SQL))
        .withColumn("n_repeat_words", F.expr(_REPEATED_WORD_COUNT_SQL))
        .drop("windows", "sorted", "starts")
    )
