"""Helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, from_json, lit, to_date

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def date_literal(value: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone and legacy calendar conversion."""
    return to_date(lit(value.isoformat()))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def map_of(entries: Mapping[str, object]) -> Column:
    """Build a map column from literal keys to constants or expressions."""
    if all(isinstance(value, str) for value in entries.values()):
        return _from_json(dict(entries), "map<string,string>")
    return create_map(*(lit(part) for entry in entries.items() for part in entry))


def array_of(values: Sequence[object]) -> Column:
    """Build an array literal."""
    if all(isinstance(value, str) for value in values):
        return _from_json(list(values), "array<string>")
    return lit(list(values))


def _from_json(values: dict | list, schema: str) -> Column:
    """Build a literal from constant-folded JSON, avoiding several JVM calls per string."""
    return from_json(lit(json.dumps(values)), schema)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name not already in ``df``, compared case-insensitively."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
