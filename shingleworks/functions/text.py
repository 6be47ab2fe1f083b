"""Text column expressions: white space, tokens, stop words and shingles.

All of them are built from Spark SQL functions, so they run inside the JVM and
need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The project's 102 English stop words, removed before shingling.
STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about above after again against all am an and any are as at be because been before being below
    between both but by can did do does down during each few for from further had has have he her here
    his i if in into is it its just me mine more most my no nor not of off on once only or other our ours
    out over own same she so some such than that the their them then there these they this those through
    to too under until up very was we were while will with you your yours
    """.split()
)

# Tokens are maximal runs of the 26 lower-case ASCII letters.
TOKEN_PATTERN = "[a-z]+"

# White space as Python's str.isspace() sees it: the Unicode White_Space
# characters plus the four ASCII information separators (Java regex syntax).
WHITESPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def require_string(df: DataFrame, column: str) -> None:
    """Reject a non-string text column when the plan is built."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StringType):
        raise TypeError(f"column {column!r} must be a string column, not {dtype.simpleString()}")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the string is empty or white space only (null stays null)."""
    return F.length(strip_ws(col)) == 0


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col, F.lit(rf"[^{WHITESPACE_CLASS[1:-1]}]+")).cast("bigint")


def normalize_newlines(col: Column) -> Column:
    """Turn each CRLF and each lone CR into LF."""
    return F.regexp_replace(col, "\r\n?", "\n")


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case the text and return the regex matches in order (null text is empty)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), F.lit(0))


def remove_stop_words(token_array: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``)."""
    words = list(stop_words)
    return F.filter(token_array, lambda t: ~t.isin(words))


def shingles(token_array: Column, k: int = 2) -> Column:
    """Distinct word k-grams joined by one space, sorted by code point.

    ``n >= k`` tokens give every window of k tokens; ``1 <= n < k`` give the one
    shingle of all tokens; no tokens give the empty set.
    """
    if k <= 0:
        raise ValueError("shingle size k must be positive")
    n = F.size(token_array)
    if k == 1:
        grams = token_array
    elif k == 2:
        grams = F.zip_with(
            F.slice(token_array, 1, n - 1),
            F.slice(token_array, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
    else:
        grams = F.transform(
            F.sequence(F.lit(1), n - k + 1),
            lambda i: F.array_join(F.slice(token_array, i, k), " "),
        )
    return (
        F.when(n == 0, F.array().cast("array<string>"))
        .when(n < k, F.array(F.array_join(token_array, " ")))
        .otherwise(F.array_sort(F.array_distinct(grams)))
    )


def clean_score(raw: Column) -> Column:
    """Parse a score field: stripped decimal text (exponent allowed) or null."""
    s = strip_ws(raw)
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return F.when(s.rlike(number), s.try_cast("double"))
