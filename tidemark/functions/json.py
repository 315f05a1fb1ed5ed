"""JSON columns: path extraction, decoding, encoding and tagged subtypes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_fields(df: DataFrame, col: str, paths: dict[str, str]) -> DataFrame:
    """Add one text column per JSONPath (``$.a.b``, ``$.items[*].id``);
    NULL in gives NULL out."""
    return df.select("*", *[F.get_json_object(F.col(col), path).alias(name) for name, path in paths.items()])


def decode_json(col: Column, schema: str, empty_list_for_null: bool = False) -> Column:
    """JSON text to a struct, array or map of the given DDL schema; unknown
    keys are ignored.  For array schemas a NULL input may become ``[]``."""
    parsed = F.from_json(col, schema)
    if empty_list_for_null and schema.strip().lower().startswith("array"):
        return F.coalesce(parsed, F.array().cast(schema))
    return parsed


def encode_json(df: DataFrame, exclude: tuple[str, ...] = (), time_format: str | None = None, tz: str = "UTC") -> Column:
    """Each row as a JSON object without ``exclude``; NULL fields are left
    out; timestamps use ``time_format`` when given."""
    options = {"timeZone": tz}
    if time_format:
        options["timestampFormat"] = time_format
    return F.to_json(F.struct(*[c for c in df.columns if c not in exclude]), options)


def encode_tagged(tag: Column, fields_by_type: dict[str, list[str]], tag_name: str = "type") -> Column:
    """A JSON object with a ``type`` property and only the fields of that
    subtype; rows of an unknown type give NULL.  Reading back with the
    superset schema of all subtypes restores every field."""
    expr = F.lit(None).cast("string")
    for kind, fields in fields_by_type.items():
        obj = F.to_json(F.struct(F.lit(kind).alias(tag_name), *[F.col(f) for f in fields]))
        expr = F.when(tag == kind, obj).otherwise(expr)
    return expr
