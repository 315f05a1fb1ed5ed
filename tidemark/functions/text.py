"""Text splitting with the rules of Java's ``String.split``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(text: Column, pattern: str) -> Column:
    """Split like Java's ``String.split(regex)``: leading and inner empty
    tokens are kept, trailing empty tokens are dropped, and an empty input
    gives one empty token.  Spark's ``split`` keeps every trailing token, so
    the trailing run of empty tokens is cut off here.
    """
    parts = F.split(text, pattern)
    # index of the last non-empty token (1-based), 0 if every token is empty
    last_kept = F.aggregate(
        F.sequence(F.lit(1), F.size(parts)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(parts, i) != "", i).otherwise(acc),
    )
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(last_kept == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, last_kept))
    )


def lines(text: Column) -> Column:
    """Split a text into its lines on the newline character."""
    return F.split(text, "\n")


def strip_trailing(text: Column, sep: str) -> Column:
    """``text`` without its trailing run of the literal separator ``sep``."""
    import re

    return F.regexp_replace(text, f"(?:{re.escape(sep)})+$", "")


def java_split_literal(text: Column, sep: str, stripped: Column | None = None) -> Column:
    """:func:`java_split` for a literal separator, without a per-token fold:
    trailing separators are stripped first, so Spark's ``split`` yields
    exactly Java's tokens.  ``stripped`` may pass a precomputed
    :func:`strip_trailing` column so the regex runs once per value."""
    import re

    stripped = strip_trailing(text, sep) if stripped is None else stripped
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep)))
    )
