"""Tests for splitting forecasts into periods and for the forecast delivery job."""

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandkit.functions.columns import MissingColumnsError
from demandkit.operators.life_cycle import LifeCycle
from demandkit.operators.reconciliation import (
    SplitCounts,
    SplitError,
    reconcile_volumes,
    validate_split,
)
from demandkit.operators.splitting import (
    disaccumulate,
    check_granularity,
    split_profile,
)
from demandkit.plans.forecast_delivery import deliver_checked_forecast, deliver_forecast
from demandkit.sources import schemas
from demandkit.sources.versions import VersionedTable
from demandkit.sources.warehouse import Warehouse
from tests.comparison import row_multiset
from tests.test_functions import expected_period_bounds

day = dt.date.fromisoformat


def make_forecast_row(product_id, start_date, end_date, value):
    return (
        product_id,
        1,
        1,
        1,
        start_date,
        end_date,
        "segment",
        value,
        0,
        "new",
        None,
        -value,
    )


@pytest.fixture(scope="module")
def three_months(table):
    return table(
        schemas.FORECAST,
        make_forecast_row(1, day("2015-01-02"), day("2015-02-01"), 100.0),
        make_forecast_row(2, day("2015-02-02"), day("2015-03-01"), 200.0),
        make_forecast_row(3, day("2015-03-02"), day("2015-04-01"), 300.0),
    )


@pytest.fixture(scope="module")
def invalid_rows(table):
    return table(
        schemas.FORECAST,
        make_forecast_row(4, day("2015-02-01"), day("2015-01-31"), 1.0),
        make_forecast_row(5, None, day("2015-01-01"), 2.0),
        make_forecast_row(6, day("2015-01-01"), None, 3.0),
    )


def test_splits_months_into_weeks_starting_monday(three_months):
    rows = disaccumulate(three_months, "W.2").orderBy("period_dt").collect()
    expected = [300 / 31] + [700 / 31] * 4 + [50] * 4 + [2100 / 31] * 4 + [900 / 31]
    assert [row.vf_forecast_value for row in rows] == expected
    assert (rows[0].period_dt, rows[0].period_end_dt) == (
        day("2015-01-02"),
        day("2015-01-04"),
    )
    assert {row.ml_forecast_value for row in rows} == {None}


def test_split_profile_counts_output_rows_for_offset_months(spark):
    months_df = spark.range(2000).selectExpr(
        "add_months(DATE '2015-01-02', int(id)) AS period_dt",
        "add_months(DATE '2015-02-01', int(id)) AS period_end_dt",
    )
    profile_df = split_profile(months_df, ["D", "W.1", "W.2", "M"])
    assert dict(profile_df.select("time_lvl", "rows_out").collect()) == {
        "D": 60874,
        "W.1": 10413,
        "W.2": 10409,
        "M": 4000,
    }


def test_single_day_row_satisfies_every_granularity(table):
    single_day_df = table(
        schemas.FORECAST,
        make_forecast_row(1, day("2015-01-05"), day("2015-01-05"), 0.1),
    )
    assert row_multiset(check_granularity(single_day_df, ["D", "M"])) == {
        ("D", 0, True): 1,
        ("M", 0, True): 1,
    }
    assert row_multiset(disaccumulate(single_day_df, "D")) == row_multiset(
        single_day_df
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    level=st.sampled_from(["W.2", "M", "D", "W.7"]),
    rows=st.lists(
        st.tuples(
            st.dates(day("1965-01-01"), day("2105-01-01")),
            st.integers(0, 400),
            st.floats(-1e9, 1e9),
        ),
        min_size=20,
    ),
)
def test_split_covers_interval_exactly_preserves_total_and_is_idempotent(
    table, level, rows
):
    input_rows = [
        make_forecast_row(n, start, start + dt.timedelta(days), value)
        for n, (start, days, value) in enumerate(rows)
    ]
    split_df = disaccumulate(table(schemas.FORECAST, *input_rows), level)
    rows_by_product = defaultdict(list)
    for row in split_df.collect():
        rows_by_product[row.product_lvl_id6].append(row)
        assert expected_period_bounds(row.period_dt, level) == expected_period_bounds(
            row.period_end_dt, level
        )
    for product_id, (start, days, value) in enumerate(rows):
        periods = sorted(rows_by_product[product_id], key=lambda row: row.period_dt)
        starts, exclusive_ends = [row.period_dt for row in periods], [
            row.period_end_dt + dt.timedelta(1) for row in periods
        ]
        assert [*starts, start + dt.timedelta(days + 1)] == [start, *exclusive_ends]
        assert len(
            {expected_period_bounds(period_start, level) for period_start in starts}
        ) == len(periods)
        assert sum(row.vf_forecast_value for row in periods) == pytest.approx(value)
    assert row_multiset(disaccumulate(split_df, level)) == row_multiset(split_df)


def test_on_invalid_drops_keeps_or_raises_for_invalid_intervals(invalid_rows):
    assert disaccumulate(invalid_rows, "W").isEmpty()
    assert row_multiset(
        disaccumulate(invalid_rows, "W", on_invalid="keep")
    ) == row_multiset(invalid_rows)
    with pytest.raises(PySparkException, match="Invalid interval"):
        disaccumulate(invalid_rows, "W", on_invalid="error").collect()


def test_accepts_uppercase_column_names_and_timestamps(three_months):
    timestamp_df = three_months.withColumn(
        "period_dt", F.expr("timestamp_ntz '2015-01-02 18:00:00'")
    ).limit(1)
    uppercase_df = timestamp_df.toDF(*[name.upper() for name in timestamp_df.columns])
    split_df = disaccumulate(uppercase_df, "M")
    assert split_df.columns == uppercase_df.columns
    assert row_multiset(split_df) == row_multiset(
        disaccumulate(three_months.limit(1), "M")
    )


def test_reconciliation_detects_missing_period(three_months):
    incomplete_df = disaccumulate(three_months, "W.2").filter(
        "period_dt <> DATE '2015-02-09'"
    )
    results = row_multiset(
        reconcile_volumes(three_months, incomplete_df),
        "product_lvl_id6",
        "vf_kept",
        "ml_kept",
    )
    assert set(results) == {(1, True, True), (2, False, True), (3, True, True)}
    with pytest.raises(SplitError, match="1 keys changed volume"):
        validate_split(three_months, incomplete_df)


def test_large_values_that_cancel_out_do_not_fail_validation(table):
    values_by_end_date = {day("2024-01-31"): 1e15, day("2024-03-07"): -1e15}
    rows = [
        make_forecast_row(1, day("2024-01-01"), end_date, value)
        for end_date, value in values_by_end_date.items()
    ]
    forecast_df = table(schemas.FORECAST, *rows)
    assert validate_split(forecast_df, disaccumulate(forecast_df, "D")) == SplitCounts(
        2, 98, 0
    )


def test_delivery_reports_row_counts_and_overwrites_on_rerun(
    spark, tmp_path, three_months, invalid_rows
):
    target = VersionedTable(spark, tmp_path)
    assert deliver_forecast(
        three_months.union(invalid_rows), "W.2", target
    ).counts == SplitCounts(6, 14, 3)
    deliver_forecast(three_months, "MONTH", target)
    assert target.read().count() == 6


def test_stages_run_in_order_and_failed_validation_keeps_previous_delivery(
    spark, tmp_path, three_months
):
    def make_suffix_stage(suffix):
        return lambda df: df.withColumn(
            "segment_name", F.concat("segment_name", F.lit(suffix))
        )

    target = VersionedTable(spark, tmp_path)
    stages = LifeCycle(
        customer=make_suffix_stage("C"),
        product=make_suffix_stage("P"),
        location=make_suffix_stage("L"),
    )
    deliver_forecast(three_months, "M", target, stages)
    invalid_stages = LifeCycle(
        location=lambda df: df.withColumn("period_end_dt", F.date_sub("period_dt", 1))
    )
    with pytest.raises(SplitError, match="invalid dates"):
        deliver_forecast(three_months, "D", target, invalid_stages)
    assert row_multiset(target.read(), "segment_name") == {("segmentPLC",): 6}


def test_forecast_with_missing_columns_raises(spark, tmp_path, three_months):
    with pytest.raises(MissingColumnsError, match="demand_type"):
        deliver_forecast(
            three_months.drop("demand_type"), "W", VersionedTable(spark, tmp_path)
        )


def test_checked_delivery_quarantines_whole_rows(spark, tmp_path, messy_dir):
    source = Warehouse(spark, messy_dir)
    result = deliver_checked_forecast(
        source["forecast"], source.hierarchies(), "W.2", Warehouse(spark, tmp_path)
    )
    quarantined_rows = row_multiset(
        Warehouse(spark, tmp_path)["forecast_quarantine"].drop("outcome")
    )
    assert quarantined_rows <= row_multiset(source["forecast"])
    assert (
        quarantined_rows.total() + result.delivery.counts.rows_in
        == source["forecast"].count()
    )
    assert result.delivery.forecast.columns == source["forecast"].columns
