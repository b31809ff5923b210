"""Tests for the query plan properties that let jobs scale to large and skewed tables."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandkit import execution
from demandkit.operators.calendars import Calendar
from demandkit.operators.intervals import find_conflicting_overlaps
from demandkit.operators.joins import null_safe_join, lookup_join
from demandkit.operators.ordering import ascending, with_global_row_number
from demandkit.operators.reports import get_examples_by_type
from demandkit.operators.splitting import disaccumulate
from demandkit.plans.csv_load import describe_columns
from demandkit.plans.sales_store import filter_by_load_months
from demandkit.queries.catalogue import all_queries, equivalent_sql
from demandkit.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, row_multiset

QUERIES = all_queries()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize(("partition_bytes", "shuffles"), [("2k", 0), ("128m", 1)])
def test_split_shuffles_only_when_forecast_has_few_partitions(
    spark, configure, sample_dir, partition_bytes, shuffles
):
    configure({"spark.sql.files.maxPartitionBytes": partition_bytes})
    forecast_df = execution.spread(Warehouse(spark, sample_dir)["forecast"])
    assert get_query_plan(disaccumulate(forecast_df, "D")).count("Exchange") == shuffles


def test_ids_flags_dates_and_timestamps_are_counted_in_one_scan(spark, table, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    schema = (
        "product_id bigint, promo_flg int, period_dt date, modified_dttm timestamp_ntz"
    )
    published_tables = warehouse.publish({"sales": table(schema, (1, 0, None, None))})
    assert (
        get_query_plan(describe_columns(warehouse, published_tables)).count("FileScan")
        == 1
    )


def test_range_check_filters_are_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["value_range_suite"](spark, sample_dir))
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == 4
        and "LessThan(stock_qty,0.0)" in plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("cross_consistency", 2),
        ("dimension_consistency", 1),
        ("missing_periods", 1),
        ("distinct_keys", 1),
    ],
)
def test_comparisons_share_shuffles_and_read_only_key_columns(
    spark, sample_dir, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (
        plan.count("Exchange") == shuffles and "Join" not in plan and "_qty" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "uncovered_periods",
        "promo_window_check",
        "invoice_price_check",
        "price_overlaps",
        "forecast_accuracy",
        "unforecast_demand",
        "orphan_volume",
    ],
)
def test_queries_use_equi_joins_when_broadcast_is_disabled(
    spark, configure, monkeypatch, sample_dir, name
):
    configure(NO_BROADCASTS)
    plans, original_stash = [], execution._stash
    monkeypatch.setattr(
        execution,
        "_stash",
        lambda df, *args: plans.append(get_query_plan(df)) or original_stash(df, *args),
    )
    plans.append(get_query_plan(QUERIES[name](spark, sample_dir)))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", "".join(plans))


def test_load_month_filter_is_pushed_down(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        filter_by_load_months(
            Warehouse(spark, sample_dir)["sell_out"], [0, 202401, 202402]
        )
    )
    assert re.search(r"PushedFilters: .*LessThan\(modified_dttm,2024-03-01", plan)


def test_examples_are_limited_before_shuffle(spark):
    findings_df = spark.range(100).selectExpr("string(id DIV 90) AS warning_type", "id")
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(get_examples_by_type(findings_df, ["id"])),
    )


def test_skew_join_applies_when_other_side_is_grouped_by_join_key(spark, configure):
    configure(NO_BROADCASTS)
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "if(pmod(id, 3) = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_and_matches_unsalted_join(spark, configure, how):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        key_expr, "pmod(id, 2) AS kind"
    )
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "1 AS wanted")
    join_args = ["key"], how, F.expr("kind = wanted")

    joined_rows = (
        lookup_join(skewed_df, lookup_df, *join_args)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == row_multiset(
        null_safe_join(skewed_df, lookup_df, *join_args)
    )
    for hot_key in (7, None):
        rows_per_task = Counter(row.task for row in joined_rows if row.key == hot_key)
        assert max(rows_per_task.values()) < rows_per_task.total() / 3


@pytest.mark.parametrize(
    "name",
    [
        "activity_outside_opening",
        "blocked_product_sales",
        "checked_disaccumulation",
        "duplicate_keys",
        "forecast_accuracy",
        "invoice_price_check",
        "sell_out_quarantine",
        "unforecast_demand",
    ],
)
def test_salting_hot_keys_preserves_query_results(
    spark, configure, monkeypatch, messy_dir, name
):
    configure({**NO_BROADCASTS, "spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr("demandkit.operators.joins._PROBED_SHARE", 1.0)
    assert_matches_sql(QUERIES[name](spark, messy_dir), equivalent_sql(name), messy_dir)


def test_salting_and_row_numbering_are_deterministic_after_shuffle_output_loss(
    spark, configure
):
    configure({**NO_BROADCASTS, "spark.sql.shuffle.partitions": "12"})
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(pmod(id, 3) = 0, 7, id) AS key"
    )
    numbered_df = with_global_row_number(skewed_df, ascending(["key"]))
    result_df = lookup_join(
        numbered_df,
        spark.range(20_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    rows_before = row_multiset(result_df)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert row_multiset(result_df) == rows_before and rows_before.total() == 30_000


def test_calendar_aggregates_hot_key_into_few_rows(spark):
    sales_df = spark.range(200_000).selectExpr(
        "1 AS key", "date_add(DATE '2024-01-01', int(pmod(id, 366))) AS period_dt"
    )
    assert Calendar.of_facts({"sales": sales_df}, ["key"]).frame.count() <= 7


def test_global_row_number_distributes_duplicates_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "if(pmod(id, 4) = 0, id, 8000) AS value"
    )
    result_pdf = (
        with_global_row_number(df, ascending(["value"]))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        list(result_pdf.place) == list(range(1, 16_001))
        and result_pdf.value.is_monotonic_increasing
    )
    assert result_pdf.task.value_counts().max() < 4_000


def test_overlapping_intervals_with_equal_values_are_not_paired(spark):
    intervals_df = spark.range(20_000).selectExpr(
        "1 AS key",
        "date_add(DATE '2024-01-01', int(pmod(id, 20))) AS first_dt",
        "date_add(DATE '2025-01-01', int(id DIV 20)) AS last_dt",
        "9.99D AS price",
    )
    assert find_conflicting_overlaps(intervals_df, ["key"], "price").count() == 0
