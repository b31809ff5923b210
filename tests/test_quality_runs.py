"""Tests for the range, key and time checks on a hand-computed example, and for the jobs that use them."""

import csv
import datetime as dt
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from demandkit.model import LOCATION, PRODUCT
from demandkit.operators import reports
from demandkit.operators.checks import CheckError, KeyCheck, RangeCheck, TimeCheck
from demandkit.operators.findings import (
    evaluate_checks,
    label_hierarchy_levels,
    standard_report,
)
from demandkit.operators.frames import union_by_name
from demandkit.plans.audit import audit_warehouse
from demandkit.plans.ledger import merge_into_ledger
from demandkit.plans.quality_run import QualityConfig, run_quality_checks
from demandkit.plans.resumable_run import ResumableRun
from demandkit.queries.quality import runs
from demandkit.queries.quality.reports import (
    findings_by_hierarchy,
    findings_summary,
    preview_findings,
)
from demandkit.queries.quality.runs import run_checks
from demandkit.sources.versions import MissingTableError, VersionedTable
from demandkit.sources.warehouse import Warehouse
from tests.comparison import row_multiset

JAN_1, JAN_2, JAN_3 = (dt.date(2024, 1, day) for day in (1, 2, 3))

CONFIG = QualityConfig(
    range_columns=[("sales", "SALES_QTY")],
    range_threshold=0,
    key_tables=["sales", "stock"],
    time_pairs=[("sales", "stock"), ("stock", "sales")],
    time_threshold=2,
    hierarchy_tables={"PRODUCT": "products"},
)

EXPECTED = [
    (1, 10, JAN_2, "Value SALES_QTY=-2.67 is below threshold 0 in sales"),
    (1, 10, JAN_3, "Value SALES_QTY=-1.00 is below threshold 0 in sales"),
    (3, 20, None, "IDs from sales not found in stock"),
    (4, 20, None, "IDs from stock not found in sales"),
    (1, 10, JAN_3, "2 records (33.3%) from sales missing in stock"),
    (3, 20, None, "2 records (33.3%) from sales missing in stock"),
    (4, 20, JAN_1, "1 records (20.0%) from stock missing in sales"),
    (2, 10, None, "ID appears in 2 or fewer time periods in sales"),
    (3, 20, None, "ID appears in 2 or fewer time periods in sales"),
    (1, 10, None, "ID appears in 2 or fewer time periods in stock"),
    (2, 10, None, "ID appears in 2 or fewer time periods in stock"),
    (4, 20, None, "ID appears in 2 or fewer time periods in stock"),
]
DISPLAY_COLUMNS = ("product_id", "location_id", "period_dt", "warning")


@pytest.fixture(scope="module")
def tables(table):
    key = "PRODUCT_ID bigint, LOCATION_ID bigint, PERIOD_DT date"
    sales = [
        (1, 10, JAN_1, 5.0),
        (1, 10, JAN_2, -2.675),
        (1, 10, JAN_3, 0.0),
        (1, 10, JAN_3, -1.0),
    ]
    sales += [(2, 10, JAN_1, None), (3, 20, None, 4.0), (None, 10, JAN_1, 1.0)]
    stock = [
        (1, 10, JAN_1, 9.0),
        (1, 10, JAN_2, 9.0),
        (2, 10, JAN_1, 9.0),
        (4, 20, JAN_1, 9.0),
        (None, 10, JAN_1, 9.0),
    ]
    return {
        "sales": table(f"{key}, SALES_QTY double", *sales),
        "stock": table(f"{key}, STOCK_QTY double", *stock),
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables):
    """Write sales as CSV with string dates, stock as Parquet, and a header-only product hierarchy."""
    directory = tmp_path_factory.mktemp("hand-made")
    tables["sales"].write.csv(
        f"{directory}/sales.csv", header=True, dateFormat="d-MMM-yy"
    )
    tables["stock"].write.parquet(f"{directory}/stock.parquet")
    (directory / "products.csv").write_text(
        "PRODUCT_LVL_ID1,PRODUCT_LVL_NM1,PRODUCT_LVL_ID2,PRODUCT_ID\n"
    )
    return str(directory)


def test_checks_produce_expected_findings(spark, tables):
    findings_df = evaluate_checks(spark, tables, CONFIG.checks()).findings()
    assert row_multiset(findings_df, *DISPLAY_COLUMNS) == Counter(EXPECTED)
    assert ("total", None, 12, "MEDIUM") in row_multiset(reports.summarize(findings_df))


def test_missing_percentage_equal_to_threshold_passes(spark, tables):
    checks = [
        TimeCheck("stock", "sales", 20, max_periods=0),
        TimeCheck("stock", "sales", 19.9, max_periods=0),
    ]
    assert row_multiset(
        evaluate_checks(spark, tables, checks).numbered_findings(),
        "check_no",
        "product_id",
    ) == {(1, 4): 1}


def test_time_check_compares_all_shared_date_columns_including_strings(spark, table):
    schema = "product_id bigint, start_dt string, end_dt string"
    rows = [(1, "1-Jan-24", "1-Jan-24"), (1, "01-JAN-24", None)]
    rows += [(2, "1-Jan-24", "1-Jan-24"), (2, "2024-01-02", "1-Jan-24")]
    input_tables = {
        "plans": table(schema, *rows),
        "done": table(schema, *rows).dropna(),
    }
    findings_df = evaluate_checks(
        spark, input_tables, [TimeCheck("plans", "done", 1)]
    ).findings()
    expected = {("plans && done", 1, JAN_1, None): 1, ("plans", 1, None, None): 1}
    assert (
        row_multiset(findings_df, "input_table", "product_id", "start_dt", "end_dt")
        == expected
    )


def test_boundary_value_null_and_nan_pass_both_range_checks(spark, table):
    df = table("`net.qty` double", (5.0,), (None,), (float("nan"),), (5.005,))
    checks = [
        RangeCheck("t", "net.qty", 5.0),
        RangeCheck("t", "net.qty", 5.0, upper=True),
    ]
    findings_df = evaluate_checks(spark, {"t": df}, checks).findings()
    assert row_multiset(findings_df, "warning") == {
        ("Value net.qty=5.00 is above threshold 5.0 in t",): 1
    }


def test_invalid_checks_are_skipped_or_raise_in_strict_mode(
    spark, table, tables, caplog
):
    input_tables = tables | {
        "notes": table("text string"),
        "products": table("product_id bigint"),
    }
    expected = {
        RangeCheck("absent", "qty"): "missing_table",
        RangeCheck("sales", "qty"): "missing_column",
        RangeCheck("notes", "text"): "missing_column",
        KeyCheck("sales", "notes"): "no_shared_id",
        KeyCheck("sales", "products", ("location_id",)): "missing_column",
        TimeCheck("sales", "products", 2): "no_shared_date",
    }
    results = evaluate_checks(spark, input_tables, expected)
    assert {skipped.check: skipped.status for skipped in results.skipped} == expected
    assert "Table absent not found" in caplog.text
    assert row_multiset(reports.summarize(results.findings())) == {
        ("total", None, 0, None): 1
    }
    with pytest.raises(CheckError, match="absent"):
        evaluate_checks(spark, input_tables, expected, strict=True)


def test_union_widens_conflicting_types_or_casts_to_string(table):
    typed_df = table("id int, day date", (1, JAN_1))
    raw_df = table("ID double, day string, note string", (1.5, "tbd", "x"))
    union_df = union_by_name([typed_df, raw_df])
    assert row_multiset(union_df) == {
        (1.0, "2024-01-01", None): 1,
        (1.5, "tbd", "x"): 1,
    }


def test_label_hierarchy_levels_rejects_fractional_ids(table):
    hierarchies = {
        PRODUCT: table("product_lvl_id1 bigint, product_id bigint"),
        LOCATION: table("location_id bigint"),
    }
    assert label_hierarchy_levels(
        table("product_id double", (7.0,)), hierarchies
    ).first().asDict() == {
        "product_lvl_id2": 7,
        "product_lvl": 2,
    }
    with pytest.raises(PySparkException, match="not a whole number"):
        label_hierarchy_levels(
            table("product_id double", (1.5,)), hierarchies
        ).collect()


def test_standard_report_truncates_dates_to_time_level(spark, table, tables):
    results = evaluate_checks(spark, tables, [RangeCheck("sales", "sales_qty")])
    report_df = standard_report(results, {PRODUCT: table("product_id bigint")}, "W")
    assert row_multiset(report_df, "product_lvl_id", "product_lvl", "period_dt") == {
        (1, 1, dt.date(2023, 12, 31)): 2
    }


def test_csv_and_parquet_tables_are_checked_together(spark, data_dir):
    findings_df = run_checks(spark, data_dir, config=CONFIG)
    expected = Counter(
        (product, 3, day, warning) for product, _, day, warning in EXPECTED
    )
    assert (
        row_multiset(
            findings_df, "product_lvl_id3", "product_lvl", "period_dt", "warning"
        )
        == expected
    )


def test_run_executes_only_configured_stages_and_rerun_overwrites_export(
    spark, data_dir, tmp_path
):
    config = replace(
        CONFIG,
        range_columns=[("stock", "stock_qty")],
        key_tables=["stock", "absent"],
        time_threshold=None,
    )
    first_run = run_quality_checks(
        spark, data_dir, tmp_path, replace(config, range_threshold=10)
    )
    assert first_run.counts == {"val_range": 5, "cross_consistency": 0}
    assert [skipped.status for skipped in first_run.skipped] == ["missing_table"] * 2
    assert row_multiset(
        Warehouse(spark, tmp_path)["data_quality_output"], "stock_qty"
    ) == {(9.0,): 5}

    second_run = run_quality_checks(spark, data_dir, tmp_path, config)
    assert Warehouse(spark, tmp_path)["data_quality_output"].isEmpty()
    (export_file,) = Path(second_run.export_path).glob("*.csv")
    assert list(csv.reader(export_file.read_text().splitlines())) == [
        second_run.findings.columns
    ]


def test_findings_summary_raises_on_missing_tables(spark, tmp_path):
    with pytest.raises(MissingTableError):
        findings_summary(spark, str(tmp_path))


def test_audit_creates_missing_tables_and_applies_parameters(
    spark, sample_dir, tmp_path
):
    parameters = {"range_threshold": 1, "time_threshold": 100, "time_level": "M"}
    source_dir = shutil.copytree(
        sample_dir, tmp_path / "source", ignore=shutil.ignore_patterns("channel_dim*")
    )
    report = audit_warehouse(
        spark, source_dir, tmp_path / "store", **parameters
    ).collect()
    table_names = set(Warehouse(spark, tmp_path / "store"))
    assert (
        len(table_names) == 11
        and {"in_sales", "in_distr_channel", "data_quality_output"} < table_names
    )
    assert "prices && channel_dim" in {row.input_table for row in report}
    assert {(row.warning_type, row.input_value) for row in report} == {
        ("val_range", 1),
        ("cross_consistency", None),
    }
    assert {row.period_dt.day for row in report if row.period_dt} == {1}


def test_resumed_run_retries_only_failed_checks(spark, tables, tmp_path):
    def restart_run():
        return ResumableRun(spark, f"{tmp_path}/run", CONFIG.checks())

    without_stock = restart_run().attempt({"sales": tables["sales"]})
    assert (len(without_stock.completed), set(without_stock.failed.values())) == (
        1,
        {"Table stock not found"},
    )
    assert row_multiset(restart_run().progress(), "attempt", "findings") == {
        (1, 2): 1,
        (None, None): 4,
    }

    with_stock = restart_run().attempt(tables)
    assert (with_stock.number, with_stock.completed, with_stock.failed) == (
        2,
        list(without_stock.failed),
        {},
    )
    assert restart_run().attempt(tables).completed == []
    assert row_multiset(restart_run().findings(), *DISPLAY_COLUMNS) == Counter(EXPECTED)


def test_table_read_failure_does_not_block_other_checks(spark, tables, tmp_path):
    # Write a synthetic corrupt file to force a read failure.
    (tmp_path / "broken.parquet").write_text("this is not Parquet")
    corrupt_df = spark.read.schema("qty double").parquet(f"{tmp_path}/broken.parquet")
    checks = [RangeCheck("broken", "qty"), RangeCheck("sales", "sales_qty")]
    run = ResumableRun(spark, f"{tmp_path}/run", checks)
    attempt = run.attempt(tables | {"broken": corrupt_df})
    assert (list(attempt.failed), attempt.completed) == (
        [repr(checks[0])],
        [repr(checks[1])],
    )
    assert run.attempts() == [attempt] and run.findings().count() == 2


def test_ledger_tracks_finding_states_and_ignores_replayed_runs(spark, table, tmp_path):
    def merge_run(run_id, *ids):
        return dict(
            merge_into_ledger(
                VersionedTable(spark, tmp_path), run_id, table("id bigint", *zip(ids))
            ).collect()
        )

    assert merge_run("monday", 1, None, None) == {1: "new", None: "new"}
    assert merge_run("tuesday", None, 2) == {1: "resolved", None: "open", 2: "new"}
    assert merge_run("monday", 1, None) == {1: "resolved", None: "open", 2: "new"}
    assert merge_run("wednesday", 1, 2) == {1: "new", None: "resolved", 2: "open"}


def test_ledger_detects_new_rows_without_explicit_run_id(spark, tmp_path):
    def merge_and_get_states(sales_ids, stock_ids):
        for name, product_ids in (("sell_out", sales_ids), ("stock", stock_ids)):
            rows = "".join(f"{product_id},1,1-Jan-24\n" for product_id in product_ids)
            (tmp_path / f"{name}.csv").write_text(
                f"product_id,location_id,period_dt\n{rows}"
            )
        ledger_df = runs.findings_ledger_merge(
            spark, str(tmp_path), str(tmp_path / "out"), earlier_runs=()
        )
        return dict(ledger_df.select("product_id", "state").collect())

    assert (
        merge_and_get_states([1], [9]) == merge_and_get_states([1], [9]) == {1: "new"}
    )
    assert merge_and_get_states([1, 2], [9, 1]) == {1: "resolved", 2: "new"}


def test_reports_use_configured_hierarchy_tables(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("product_id,price\n1,-1\n")
    (tmp_path / "products.csv").write_text("product_id,product_lvl_id1\n1,100\n")
    config = QualityConfig(
        [("prices", "price")], 0, hierarchy_tables={"product": "products"}
    )
    assert row_multiset(
        runs.label_hierarchy_levels(spark, str(tmp_path), config), "product_lvl_id2"
    ) == {(1,): 1}
    report_df = runs.standard_report(spark, str(tmp_path), config=config)
    assert row_multiset(report_df, "product_lvl_id", "product_lvl") == {(1, 2): 1}
    assert findings_by_hierarchy(spark, str(tmp_path), config).count() == 2


def test_coverage_audit_supports_custom_date_columns_and_skips_invalid_pairs(
    spark, tmp_path, caplog
):
    (tmp_path / "orders.csv").write_text("shop_id,order_dt\n1,1-Jan-24\n1,5-Jan-24\n")
    (tmp_path / "leases.csv").write_text("shop_id,from_dt,to_dt\n1,3-Jan-24,\n")
    pair = {
        "table": "orders",
        "other": "leases",
        "threshold": 49,
        "date": "order_dt",
        "grains": {"shop": ["shop_id"]},
    }
    pairs = [
        pair | {"other_dates": ["from_dt", "to_dt"]},
        pair | {"other_dates": ["from_dt"], "threshold": 100},
        pair,
    ]
    findings_df = runs.time_coverage_audit(
        spark, str(tmp_path), config=QualityConfig(coverage_pairs=pairs)
    )
    assert row_multiset(
        findings_df, "grain", "shop_id", "period_dt", "missing_pct"
    ) == {("shop", 1, JAN_1, 50): 1}
    assert "leases lacks the columns period_dt" in caplog.text


def test_audit_checks_sales_and_sell_in_when_present(spark, empty_dir, tmp_path):
    source_dir = shutil.copytree(empty_dir, tmp_path / "source")
    (source_dir / "in_sales.csv").write_text(
        "product_id,location_id,period_dt,sales_qty\n1,1,1-Jan-24,-3\n"
    )
    (source_dir / "sell_in.csv").write_text(
        "product_id,period_dt,shipments_qty\n1,1-Jan-24,-4\n2,1-Jan-24,4\n"
    )
    report_df = audit_warehouse(spark, source_dir, tmp_path / "store")
    assert row_multiset(report_df, "input_table", "period_dt") == {
        ("in_sales", JAN_1): 1,
        ("sell_in", JAN_1): 1,
    }


def test_report_from_stored_run_matches_recomputed_report(spark, data_dir, tmp_path):
    run_quality_checks(spark, data_dir, tmp_path, CONFIG)
    stored_df = preview_findings(spark, "no tables are read", 20, run_dir=str(tmp_path))
    assert row_multiset(stored_df) == row_multiset(
        preview_findings(spark, data_dir, 20, CONFIG)
    )
