"""Tests for merging sales batches and splitting sales into clean and rejected rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandkit.plans.sales_store import SalesStore, quarantine_sales
from demandkit.sources.versions import PartitionedTable, VersionedTable
from demandkit.sources.warehouse import Warehouse
from tests.comparison import row_multiset

SCHEMA = """
    product_id bigint, location_id bigint, customer_id bigint, distr_channel_id bigint, period_dt date,
    shipments_qty double, shipments_amount double, cost double, modified_dttm timestamp_ntz, delete_flg int
"""


def make_sales_row(product, month, quantity, load_month, deleted=0):
    return (
        product,
        1,
        1,
        1,
        dt.date(2024, month, 1),
        quantity,
        None,
        0.5,
        dt.datetime(2024, load_month, 2),
        deleted,
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    store = SalesStore(spark, tmp_path)
    initial_df = table(
        SCHEMA,
        make_sales_row(1, 1, 5.0, 1),
        make_sales_row(2, 2, 6.0, 2),
        make_sales_row(3, 2, 7.0, 2),
        make_sales_row(None, 2, 8.0, 2),
    )
    store.merge(initial_df)
    store.merge(
        table(SCHEMA, make_sales_row(2, 2, 6.0, 3, deleted=1)),
        table(SCHEMA, make_sales_row(3, 2, 1.0, 4)),
    )
    partition_paths = PartitionedTable(
        spark, tmp_path / "sell_out_versions"
    ).partitions()
    versions = {
        month: path.partition("/")[0] for month, path in partition_paths.items()
    }
    assert versions == {
        "202401": "v000001",
        "202402": "v000002",
        "rejected-202402": "v000001",
    }

    store.merge(initial_df)
    assert row_multiset(store.current()) == {
        make_sales_row(1, 1, 5.0, 1): 1,
        make_sales_row(3, 2, 1.0, 4): 1,
    }
    assert row_multiset(store.quarantine()) == {make_sales_row(None, 2, 8.0, 2): 1}


def test_failed_merge_leaves_table_unchanged(spark, table, tmp_path):
    store = SalesStore(spark, tmp_path)
    store.merge(table(SCHEMA, make_sales_row(1, 1, 5.0, 1)))
    with pytest.raises(PySparkException, match="lost"):
        store.merge(
            store.current().withColumn("cost", F.raise_error("lost").cast("double"))
        )
    assert row_multiset(store.current()) == {make_sales_row(1, 1, 5.0, 1): 1}


def test_clean_and_rejected_rows_reconcile_with_source(spark, messy_dir, tmp_path):
    source = Warehouse(spark, messy_dir)
    sales_df = source["sell_out"]
    result = quarantine_sales(
        sales_df, source["stock"], source.hierarchies(), VersionedTable(spark, tmp_path)
    )
    clean_rows = row_multiset(result.clean)
    assert clean_rows and clean_rows + row_multiset(
        result.rejected, *sales_df.columns
    ) == row_multiset(sales_df)


def test_merge_writes_one_file_per_month_regardless_of_task_count(
    spark, configure, sample_dir, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    SalesStore(spark, tmp_path).merge(Warehouse(spark, sample_dir)["sell_out"])
    assert {
        len(list(month_dir.glob("*.parquet")))
        for month_dir in tmp_path.rglob("month=*")
    } == {1}
