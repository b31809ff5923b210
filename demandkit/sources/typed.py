"""Schema enforcement and type casting for raw tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from demandkit.functions.columns import get_column_types, quoted, require_columns
from demandkit.functions.text_dates import (
    is_unparseable,
    parse_date,
    parse_stamp,
    null_if_open_ended,
)
from demandkit.model import Dimension

BAD_COLUMNS = "bad_columns"
TIMESTAMP_COLUMNS = ("open_dttm", "close_dttm", "modified_dttm")


def _cast_or_null(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it cannot be converted."""
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return parse_date(value)
    if isinstance(source_type, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        return parse_stamp(value)
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, StringType
    ):
        return F.when(converted == value, converted)
    return converted


def _build_typed_columns(raw_df: DataFrame, schema: str) -> tuple[list[Column], Column]:
    target_schema = StructType.fromDDL(schema)
    source_types = get_column_types(raw_df)
    require_columns(raw_df, target_schema.names, "The raw table")
    typed_columns, cast_failures = [], []
    for field in target_schema:
        value = raw_value = F.col(quoted(field.name))
        if source_types[field.name.lower()] != field.dataType:
            value = _cast_or_null(
                raw_value, source_types[field.name.lower()], field.dataType
            )
            cast_failures.append(
                F.when(is_unparseable(raw_value.cast("string"), value), field.name)
            )
        typed_columns.append(value.alias(field.name))
    return typed_columns, F.nullif(F.concat_ws(",", *cast_failures), F.lit("")).alias(
        BAD_COLUMNS
    )


def apply_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, matched by name regardless of order or case, and add ``bad_columns``.

    Values that cannot be cast become null, and ``bad_columns`` lists the affected columns; it is null for valid rows.
    Blank strings become null without being flagged. A missing column raises an error.
    """
    typed_columns, bad_columns = _build_typed_columns(raw_df, schema)
    return raw_df.select(*typed_columns, bad_columns)


def find_schema_violations(raw_df: DataFrame, schema: str) -> DataFrame:
    """Return the rows that :func:`apply_schema` flags as invalid, with their raw values and ``bad_columns``."""
    return raw_df.select("*", _build_typed_columns(raw_df, schema)[1]).filter(
        f"{BAD_COLUMNS} IS NOT NULL"
    )


def parse_hierarchy(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Parse a hierarchy's ``TIMESTAMP_COLUMNS`` and flag parse failures in ``bad_stamp``, keeping all other columns.

    Level name and description columns with another dimension's prefix are renamed to use this dimension's prefix.
    Missing timestamp columns are added as null, and open-ended sentinel values in ``close_dttm`` become null.
    """
    column_types = get_column_types(raw_df)
    canonical_names = {
        name: re.sub(r"^.+_lvl_(?=(nm|desc)\d+$)", f"{dimension.name}_lvl_", name)
        for name in column_types
    }
    renames = {
        name: new_name
        for name, new_name in canonical_names.items()
        if new_name not in column_types
    }

    timestamps = {}
    has_invalid_timestamp = F.lit(False)
    for name in TIMESTAMP_COLUMNS:
        if isinstance(column_types.get(name), StringType):
            timestamps[name] = parse_stamp(name)
            has_invalid_timestamp |= is_unparseable(name, timestamps[name])
        else:
            timestamps[name] = F.expr(
                f"CAST({name if name in column_types else 'NULL'} AS timestamp_ntz)"
            )
    timestamps["close_dttm"] = null_if_open_ended(timestamps["close_dttm"])
    return raw_df.withColumnsRenamed(renames).withColumns(
        {**timestamps, "bad_stamp": has_invalid_timestamp}
    )


def get_leaf_members(hierarchy_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the leaf members of a parsed hierarchy, using a schema common to all dimensions."""
    level_columns = dimension.level_columns(hierarchy_df)
    return hierarchy_df.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.leaf).alias("member_id"),
        F.lit(len(level_columns) + 1).alias("member_lvl"),
        F.expr(
            f"bigint({level_columns[-1] if level_columns else 'NULL'}) AS parent_id"
        ),
        F.col(f"{dimension.name}_nm").alias("member_nm"),
        *TIMESTAMP_COLUMNS,
        "delete_flg",
        "bad_stamp",
    )
