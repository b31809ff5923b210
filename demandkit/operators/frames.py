"""DataFrame utilities for unions, schema alignment and evaluating multiple cases in a single scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NullType, NumericType, StructType

from demandkit.functions.columns import get_column_types, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name, keeping duplicate rows.

    Missing columns are filled with null. Conflicting types are widened if all are numeric, and otherwise cast to string.
    """
    dfs = list(dfs)
    schemas = [get_column_types(df) for df in dfs]
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for column_types in schemas:
        for name, data_type in column_types.items():
            if not isinstance(data_type, NullType):
                types_by_column[name].add(data_type)
    conflicting_cols = [
        name
        for name, data_types in types_by_column.items()
        if len(data_types) > 1
        and not all(isinstance(dtype, NumericType) for dtype in data_types)
    ]

    def cast_conflicting_columns(
        df: DataFrame, column_types: Mapping[str, DataType]
    ) -> DataFrame:
        casts = {
            name: F.col(quoted(name)).cast("string")
            for name in conflicting_cols
            if name in column_types
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, True),
        map(cast_conflicting_columns, dfs, schemas),
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "input_table"
) -> DataFrame:
    """Union DataFrames with :func:`union_by_name`, adding the source table name as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def reorder_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move ``leading_cols`` to the front, ignoring any that are not in ``df``."""
    names = df.columns
    return df.selectExpr(
        *[
            quoted(name)
            for name in dict.fromkeys([*leading_cols, *names])
            if name in names
        ]
    )


def explode_cases(cases: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column for ``select`` that explodes each row into one row per case, sharing a single scan.

    All cases must map the same column names, in the same order, to columns or literal values.
    """
    case_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in case.items()])
        for case in cases
    ]
    return F.inline(F.array(*case_structs))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns in the DDL ``schema``, filling missing columns with null."""
    column_types = get_column_types(df)
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name.lower() in column_types else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration or metadata rows, using Arrow to bypass the Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
