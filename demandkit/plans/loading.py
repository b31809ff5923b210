"""Jobs that load typed tables into a warehouse and create missing required tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.model import Dimension
from demandkit.operators.frames import empty_table, union_by_name
from demandkit.sources.schemas import REQUIRED_TABLES
from demandkit.sources.typed import (
    BAD_COLUMNS,
    apply_schema,
    get_leaf_members,
    parse_hierarchy,
    find_schema_violations,
)
from demandkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TypedLoad:
    """The stored valid rows cast to the declared schema, and the quarantined rows with their raw text."""

    table: DataFrame
    quarantine: DataFrame


def load_typed_table(
    raw_df: DataFrame, schema: str, store: Warehouse, name: str
) -> TypedLoad:
    """Publish the rows that conform to ``schema`` as ``name`` and the rest, unmodified, as ``{name}_quarantine``."""
    valid_df = (
        apply_schema(raw_df, schema).filter(f"{BAD_COLUMNS} IS NULL").drop(BAD_COLUMNS)
    )
    return TypedLoad(
        *store.publish(
            {
                name: valid_df,
                f"{name}_quarantine": find_schema_violations(raw_df, schema),
            }
        ).values()
    )


def load_hierarchies(
    raw_tables: Mapping[Dimension, DataFrame], store: Warehouse
) -> DataFrame:
    """Publish each hierarchy as a typed table and return the union of their leaf members."""
    stored_tables = store.publish(
        {
            dimension.table: parse_hierarchy(df, dimension)
            for dimension, df in raw_tables.items()
        }
    )
    return union_by_name(
        get_leaf_members(stored_tables[dimension.table], dimension)
        for dimension in raw_tables
    )


def ensure_tables(
    store: Warehouse, schemas: Mapping[str, str] = REQUIRED_TABLES
) -> dict[str, bool]:
    """Create missing tables as empty, leave existing ones unchanged, and return whether each already existed.

    A table exists only once it is committed, so an interrupted run can be completed by rerunning it.
    """
    existed = {name: name in store for name in schemas}
    missing = {
        name: empty_table(store.spark, schema)
        for name, schema in schemas.items()
        if not existed[name]
    }
    store.publish(missing)
    if missing:
        log.info("Created empty tables: %s", ", ".join(missing))
    return existed


def describe_tables(store: Warehouse, existed: Mapping[str, bool]) -> DataFrame:
    """Return the result of :func:`ensure_tables` as a DataFrame, with each stored table's row and column counts."""
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.lit(existed[name]).alias("existed"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in store.tables(*existed).items()
    )
