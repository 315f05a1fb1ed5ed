"""Keyword, URL and regular-expression column functions (Java regex
syntax, evaluated by Spark's JVM engine)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matched_keywords(text: Column, words: Sequence[str], sep: str = ";") -> Column:
    """The keywords a text mentions, as one cell of a report: each once, in
    the order of ``words``.  Blank keywords are ignored; a text without
    keywords, or NULL, gives an empty cell."""
    wanted = dict.fromkeys(word for word in words if word.strip())
    return F.concat_ws(sep, *[F.when(text.contains(word), word) for word in wanted])


def join_field(items: Column, field: str, sep: str = ";") -> Column:
    """One field of all structs in an array, as a readable list without NULLs
    and values of spaces only.  The value of a single struct is returned as it
    is, and NULL stays NULL."""
    values = items.getField(field)
    return F.when(F.size(values) == 1, F.get(values, 0)).otherwise(F.array_join(F.filter(values, lambda value: F.trim(value) != ""), sep))


def url_token(url: Column, param: str, template: str, default: str | None = None) -> Column:
    """The first of the comma-separated values of a query parameter, written
    into ``template`` at ``{}``; ``default`` if the URL lacks the parameter."""
    first = F.regexp_extract(url, rf"^[^#?]*\?(?:[^#]*&)?{re.escape(param)}=([^&#,]*)", 1)
    present = url.rlike(rf"^[^#?]*\?(?:[^#]*&)?{re.escape(param)}=")
    return F.when(present, F.format_string(template.replace("%", "%%").replace("{}", "%s"), first)).otherwise(F.lit(default))


def find_all(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their 0-based offsets, as an array of
    ``struct(match, start)``.  Offsets come from the lengths of the text
    pieces between matches (``split`` on the same pattern)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.split(text, pattern)
    starts = F.transform(
        F.sequence(F.lit(1), F.size(matches)),
        lambda i: F.aggregate(
            F.sequence(F.lit(1), i),
            F.lit(0),
            lambda acc, j: acc
            + F.length(F.element_at(pieces, j))
            + F.when(j < i, F.length(F.element_at(matches, j))).otherwise(F.lit(0)),
        ),
    )
    return F.when(
        F.size(matches) > 0,
        F.arrays_zip(matches.alias("match"), starts.alias("start")),
    ).otherwise(F.array().cast("array<struct<match:string,start:int>>"))


def extract_groups(text: Column, pattern: str, groups: int) -> Column:
    """Capture groups 1..``groups`` of the first match, as an array."""
    return F.array(*[F.regexp_extract(text, pattern, g) for g in range(1, groups + 1)])


def replace_groups(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match; ``$1`` refers to a capture group."""
    return F.regexp_replace(text, pattern, replacement)
