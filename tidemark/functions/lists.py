"""Packed id lists such as ``"19,7,1"`` in raw log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def list_items(text: Column, sep: str = ",") -> Column:
    """Split a packed list, trim every item and drop empty items (order and
    repeats kept).  Result is ``ARRAY<STRING>``."""
    items = F.transform(F.split(text, sep), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def id_list(text: Column, sep: str = ",") -> Column:
    """Packed list to ``ARRAY<BIGINT>``; an item that is not an integer
    becomes NULL so callers can either reject the row or skip the item."""
    return F.transform(
        list_items(text, sep),
        lambda x: F.when(x.rlike(INTEGER_TEXT), x.try_cast("bigint")),
    )


def ids_or_skip(text: Column, sep: str = ",") -> Column:
    """Packed list to ``ARRAY<BIGINT>`` keeping only the integer items."""
    return F.filter(id_list(text, sep), lambda x: x.isNotNull())


def has_bad_item(ids: Column) -> Column:
    """True when a list parsed by :func:`id_list` held a non-integer item."""
    return F.exists(ids, lambda x: x.isNull())
