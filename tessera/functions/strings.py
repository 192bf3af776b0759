"""String expressions: Java-style splitting, tokenizing, path parts and number parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word characters for tokenizing are ASCII letters, digits and underscore, so every
# maximal run of anything else (accented letters included) separates two tokens.
NON_WORD_RUN = r"\W+"
SINGLE_SPACE = " "

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_split(pieces: Column, s: Column) -> Column:
    """Finish a Java-style split from ``pieces = split(s, regex, -1)``.

    Java's ``String.split(regex)`` keeps a leading empty piece and drops the trailing
    ones; ``""`` gives ``[""]`` and a string of separators gives ``[]``.  Spark's
    ``split`` keeps trailing empty pieces, so the array is cut after its last
    non-empty element.  The lambda only looks at single elements.
    """
    # position (from the end) of the last non-empty piece; 0 when every piece is empty
    from_end = F.array_position(F.transform(F.reverse(pieces), lambda x: x != ""), True)
    return (F.when(s.isNull(), F.lit(None))
            .when(s == "", F.array(F.lit("")))
            .when(from_end == 0, F.array().cast("array<string>"))
            .otherwise(F.slice(pieces, 1, F.size(pieces) - from_end + 1)))


def java_split(s: Column, regex: str) -> Column:
    """Split like Java's ``String.split(regex)`` (see :func:`trim_split`)."""
    return trim_split(F.split(s, regex, -1), s)


def with_java_split(df: DataFrame, text: str, regex: str, out: str, lower: bool = True) -> DataFrame:
    """Add ``out``: the Java-style split of column ``text`` (lower-cased pieces by default).

    The regex split is computed in its own projection and referenced by name, so it
    runs once per row even though the trimming refers to it several times.
    """
    pieces = df.withColumn("_pieces", F.split(F.col(text), regex, -1))
    tokens = trim_split(F.col("_pieces"), F.col(text))
    if lower:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    return pieces.withColumn(out, tokens).drop("_pieces")


def word_tokens(s: Column) -> Column:
    """Lower-cased word tokens of ``s``: split on runs of non-word characters."""
    return F.transform(java_split(s, NON_WORD_RUN), lambda t: F.lower(t))


def space_tokens(s: Column) -> Column:
    """Lower-cased tokens of ``s`` split at every single space."""
    return F.transform(java_split(s, SINGLE_SPACE), lambda t: F.lower(t))


def has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def parent_dir(path: Column) -> Column:
    """Second-to-last segment of a ``/``-separated path; null with fewer than two segments."""
    parts = java_split(path, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def format_time(millis: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as text in an explicit pattern (session time zone)."""
    return F.date_format(F.timestamp_millis(millis), fmt)


def format_values(fmt: str, *cols: Column) -> Column:
    """printf-style formatting of several columns (decimals, percentages, joined text)."""
    return F.format_string(fmt, *cols)
