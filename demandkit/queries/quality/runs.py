"""End-to-end data quality runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandkit.execution import new_checkpoint_path
from demandkit.model import DIMENSIONS, PRODUCT_LOCATION
from demandkit.operators import findings, time_checks
from demandkit.operators.calendars import Calendar
from demandkit.operators.findings import (
    TAG_COLUMNS,
    CheckResults,
    evaluate_checks,
    select_findings,
)
from demandkit.plans.audit import audit_warehouse
from demandkit.plans.control_table import (
    CONTROL_TABLE,
    checkable_tables,
    plan_checks,
    run_client_checks,
)
from demandkit.plans.ledger import (
    compute_content_hash,
    filter_loaded_before,
    merge_into_ledger,
)
from demandkit.plans.quality_run import (
    COVERAGE_RUN,
    OUTPUT_TABLE,
    STANDARD_RUN,
    QualityConfig,
    export_findings,
    run_quality_checks,
)
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "run_checks",
    "warehouse_audit",
    "time_coverage_audit",
    "check_plan",
    "run_checks_from_parameters",
    "write_findings",
    "union_findings",
    "label_hierarchy_levels",
    "standard_report",
    "findings_ledger_merge",
]

_EXPORT_SCHEMA = """
    warning_type string, input_table string, product_id bigint, location_id bigint, customer_id bigint,
    distr_channel_id bigint, promo_id bigint, period_dt date, price double, promo_price double, promo_mechanics string,
    warning string
"""


def run_configured_checks(
    spark: SparkSession, data_dir: str, config: QualityConfig
) -> CheckResults:
    """Run the configured checks and return the results without writing them.

    Raises if a check cannot run, since skipping it would make a report look clean.
    """
    checks = config.checks()
    tables = Warehouse(spark, data_dir).tables(
        *[name for check in checks for name in check.tables]
    )
    return evaluate_checks(spark, tables, checks, strict=True)


def run_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: QualityConfig = STANDARD_RUN,
) -> DataFrame:
    """Run the range, key and time checks, and export the findings as CSV.

    The export keeps every source column. The result contains each finding's labelled IDs, levels, date and tags.
    """
    labelled_df = run_quality_checks(
        spark, data_dir, output_dir or new_checkpoint_path(spark, "quality"), config
    ).findings
    id_columns = [
        name
        for dimension in DIMENSIONS
        for name in labelled_df.columns
        if name.startswith(dimension.node)
    ]
    level_columns = [
        dimension.level
        for dimension in DIMENSIONS
        if dimension.level in labelled_df.columns
    ]
    fields = [
        *(f"{name} bigint" for name in id_columns),
        *(f"{name} int" for name in level_columns),
        "period_dt date",
    ]
    return select_findings(
        labelled_df,
        ", ".join([*fields, labelled_df.select(*TAG_COLUMNS).schema.toDDL()]),
    )


def warehouse_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_threshold: float = 0,
    time_threshold: float = 2,
    level: str = "D",
) -> DataFrame:
    """Audit fact and dimension tables together and write the report in the standard 14-column schema."""
    audit_dir = output_dir or new_checkpoint_path(spark, "audit")
    return audit_warehouse(
        spark, data_dir, audit_dir, range_threshold, time_threshold, level
    )


def time_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: QualityConfig = COVERAGE_RUN,
) -> DataFrame:
    """Find and publish date coverage gaps in daily or interval tables, per product, location and product-location.

    Only ``config.coverage_pairs`` are checked. A pair whose table or column is missing is logged and skipped.
    """
    checks = QualityConfig(coverage_pairs=config.coverage_pairs).checks()
    findings_df = evaluate_checks(spark, Warehouse(spark, data_dir), checks).findings()
    published_df = (
        Warehouse(spark, output_dir or new_checkpoint_path(spark, "coverage"))
        .target(OUTPUT_TABLE)
        .publish(findings_df)
    )
    id_columns = dict.fromkeys(
        [*PRODUCT_LOCATION, *(key for check in checks for key in check.keys)]
    )
    keys_ddl = ", ".join(f"{key} bigint" for key in id_columns)
    return select_findings(
        published_df,
        f"input_table string, grain string, {keys_ddl}, period_dt date, missing_pct double",
    )


def check_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each check in the control table is ready, or why it cannot run."""
    source = Warehouse(spark, data_dir)
    return plan_checks(source[CONTROL_TABLE], checkable_tables(source)).drop(
        "column", "threshold", "other_table"
    )


def run_checks_from_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Run the checks in the control table for one or all clients and write the findings per client."""
    return run_client_checks(
        spark, data_dir, output_dir or new_checkpoint_path(spark, "clients"), client
    ).findings


def write_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: QualityConfig = STANDARD_RUN,
) -> DataFrame:
    """Export a run's findings as CSV, and return their main columns as read back from the files."""
    exported_df = export_findings(
        union_findings(spark, data_dir, config),
        output_dir or new_checkpoint_path(spark, "export"),
    )
    return select_findings(exported_df, _EXPORT_SCHEMA)


def union_findings(
    spark: SparkSession, data_dir: str, config: QualityConfig = STANDARD_RUN
) -> DataFrame:
    """Union a run's row-level and key-level findings into one DataFrame, keeping all columns."""
    return run_configured_checks(spark, data_dir, config).findings()


def label_hierarchy_levels(
    spark: SparkSession, data_dir: str, config: QualityConfig = STANDARD_RUN
) -> DataFrame:
    """Return a run's findings with all columns, naming each leaf ID column after its hierarchy level."""
    hierarchies = config.hierarchies(Warehouse(spark, data_dir))
    return findings.label_hierarchy_levels(
        union_findings(spark, data_dir, config), hierarchies
    )


def standard_report(
    spark: SparkSession,
    data_dir: str,
    level: str = "D",
    config: QualityConfig = STANDARD_RUN,
) -> DataFrame:
    """Return a run's findings in the standard 14-column schema, with dates at the given time level."""
    results = run_configured_checks(spark, data_dir, config)
    return findings.standard_report(
        results, config.hierarchies(Warehouse(spark, data_dir)), level
    )


def findings_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    earlier_runs: Sequence[str] = ("2024-04-01",),
) -> DataFrame:
    """Merge sales days with no stock record into a ledger that tracks them as new, still open or resolved.

    ``earlier_runs`` lists cutoff timestamps, oldest first. For each, a run is replayed on the rows loaded before it.
    A final run on all rows is recorded under ``run_id``, which defaults to a content hash of the input. Runs already
    in the ledger are skipped.
    """
    tables = Warehouse(spark, data_dir).tables("sell_out", "stock")
    ledger = Warehouse(
        spark, output_dir or new_checkpoint_path(spark, "ledger")
    ).target("findings_ledger")
    snapshots = {
        cutoff: {
            name: filter_loaded_before(df, dt.datetime.fromisoformat(cutoff))
            for name, df in tables.items()
        }
        for cutoff in earlier_runs
    }
    for ledger_run_id, snapshot in {
        **snapshots,
        run_id or compute_content_hash(tables.values()): tables,
    }.items():
        missing_df = time_checks.missing_periods(
            Calendar.of_facts(snapshot, PRODUCT_LOCATION), [("sell_out", "stock")]
        )
        merge_into_ledger(ledger, ledger_run_id, missing_df.drop("input_table"))
    return ledger.read()
