"""Reports on the findings of a data quality run.

Each report runs the configured checks, unless ``run_dir`` points to the output of a previous ``run_checks`` call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import LEAF_IDS, LOCATION, PRODUCT
from demandkit.operators import reports
from demandkit.operators.findings import select_findings
from demandkit.plans.quality_run import (
    STANDARD_RUN,
    QualityConfig,
    read_exported_findings,
)
from demandkit.queries.quality.runs import union_findings
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "findings_summary",
    "findings_by_type",
    "findings_by_table",
    "findings_severity",
    "top_tables",
    "sample_findings",
    "preview_findings",
    "findings_by_hierarchy",
    "location_scorecard",
]

_REPORT_SCHEMA = """
    warning_type string, input_table string, product_id bigint, location_id bigint, customer_id bigint,
    distr_channel_id bigint, period_dt date, warning string
"""
_DISPLAY_COLUMNS = ("input_table", *LEAF_IDS, "period_dt", "warning")


def _findings(
    spark: SparkSession, data_dir: str, config: QualityConfig, run_dir: str | None
) -> DataFrame:
    findings = (
        read_exported_findings(spark, run_dir)
        if run_dir
        else union_findings(spark, data_dir, config)
    )
    return select_findings(findings, _REPORT_SCHEMA)


def findings_summary(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Summarize a run: total findings with severity, and counts by warning type and by table or table pair."""
    return reports.summarize(_findings(spark, data_dir, config, run_dir))


def findings_by_type(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Count a run's findings per warning type."""
    return reports.count_issues(
        _findings(spark, data_dir, config, run_dir), "warning_type"
    )


def findings_by_table(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Count a run's findings per table or ordered pair of tables."""
    return reports.count_issues(
        _findings(spark, data_dir, config, run_dir), "input_table"
    )


def findings_severity(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Return a single row with the run's severity, based on its number of findings."""
    return reports.graded(
        reports.count_issues(_findings(spark, data_dir, config, run_dir))
    )


def top_tables(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Rank the tables and table pairs with the most findings."""
    return reports.top_tables(_findings(spark, data_dir, config, run_dir), count)


def sample_findings(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Return a deterministic sample of findings for each warning type."""
    return reports.get_examples_by_type(
        _findings(spark, data_dir, config, run_dir), _DISPLAY_COLUMNS, count
    )


def preview_findings(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the first ``count`` findings of a run, using a deterministic order."""
    return reports.preview(
        _findings(spark, data_dir, config, run_dir), _DISPLAY_COLUMNS, count
    )


def findings_by_hierarchy(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Roll up a run's findings along the product hierarchy to identify the affected branches."""
    products = config.hierarchy(Warehouse(spark, data_dir), PRODUCT)
    return reports.count_issues_by_level(
        _findings(spark, data_dir, config, run_dir), PRODUCT, products
    )


def location_scorecard(
    spark: SparkSession,
    data_dir: str,
    config: QualityConfig = STANDARD_RUN,
    run_dir: str | None = None,
) -> DataFrame:
    """Build a data quality scorecard for all locations, including those without findings."""
    locations = config.hierarchy(Warehouse(spark, data_dir), LOCATION)
    return reports.build_scorecard(
        _findings(spark, data_dir, config, run_dir), LOCATION, locations
    )
