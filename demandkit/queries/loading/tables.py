"""Load jobs that write their tables to ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.execution import new_checkpoint_path
from demandkit.operators.frames import union_by_name
from demandkit.operators.screening import SALES_FLAGS
from demandkit.plans.loading import load_hierarchies, load_typed_table
from demandkit.plans.sales_store import SALES_KEY, SalesStore, quarantine_sales
from demandkit.sources.schemas import DECLARED_TABLES
from demandkit.sources.typed import apply_schema
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "read_typed_table",
    "load_dimensions",
    "sell_out_upsert",
    "sell_out_quarantine",
]


def _store(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_checkpoint_path(spark, "load"))


def read_typed_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "promos",
    schema: str | None = None,
) -> DataFrame:
    """Load a raw table with its declared schema, quarantining rows with malformed values.

    Returns all rows cast to the schema. Quarantined rows list their malformed columns in ``bad_columns``.
    """
    schema = schema or DECLARED_TABLES[table]
    result = load_typed_table(
        Warehouse(spark, data_dir).as_stored(table),
        schema,
        _store(spark, output_dir),
        table,
    )
    return union_by_name([result.table, apply_schema(result.quarantine, schema)])


def load_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four hierarchies as typed tables and return all their members."""
    return load_hierarchies(
        Warehouse(spark, data_dir).hierarchies(), _store(spark, output_dir)
    )


def sell_out_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_merge: int = 12,
) -> DataFrame:
    """Upsert the monthly sales batches, applying corrections and deletions, and return the current row per key."""
    store = SalesStore(spark, output_dir or new_checkpoint_path(spark, "sales"))
    store.backfill(Warehouse(spark, data_dir)["sell_out"], months_per_merge)
    return store.current().select(
        *SALES_KEY, "shipments_qty", "shipments_amount", "modified_dttm"
    )


def sell_out_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split sales into valid and rejected rows, write both, and return the rejected rows with their error flags."""
    source = Warehouse(spark, data_dir)
    sales, stock = source.tables("sell_out", "stock").values()
    target = _store(spark, output_dir).target("sell_out_screened")
    result = quarantine_sales(sales, stock, source.hierarchies(), target)
    return result.rejected.select(*SALES_KEY, "shipments_qty", *SALES_FLAGS)
