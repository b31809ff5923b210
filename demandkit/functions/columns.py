"""Helpers for column names and conditions. Names are compared case-insensitively, as in Spark."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in an expression, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def get_column_types(df: DataFrame) -> dict[str, DataType]:
    """Map each lowercase column name to its data type, in schema order."""
    return {field.name.lower(): field.dataType for field in df.schema}


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` lacks any of the columns. ``label`` identifies it in the message."""
    column_types = get_column_types(df)
    missing = [name for name in names if name.lower() not in column_types]
    if missing:
        raise MissingColumnsError(f"{label} lacks the columns {', '.join(missing)}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. At least one condition is required."""
    return reduce(operator.or_, conditions)


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in names))


def literal_at(index: Column | str, values: Iterable[object]) -> Column:
    """Return the element at the zero-based ``index`` of a literal array of ``values``."""
    return F.get(F.lit(list(values)), index)


def hash_columns(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hashes skip nulls, so each column's null flag is hashed too."""
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in names)
    return F.expr(f"xxhash64({hash_args})")
