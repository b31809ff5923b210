"""Run range, key and time checks and export their findings as one table, labelled by hierarchy level."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from demandkit.execution import run_concurrently
from demandkit.model import DIMENSIONS, INTERVAL_COLUMNS, Dimension
from demandkit.operators.checks import (
    Check,
    CoverageCheck,
    RangeCheck,
    TimeCheck,
    build_key_checks,
)
from demandkit.operators.findings import (
    SkippedCheck,
    evaluate_checks,
    label_hierarchy_levels,
)
from demandkit.operators.reports import count_issues
from demandkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTPUT_TABLE = "data_quality_output"


@dataclass(frozen=True)
class QualityConfig:
    """Data quality run configuration. The range and time stages run only if both their tables and threshold are set."""

    range_columns: Sequence[tuple[str, str]] = ()
    """(table, column) pairs whose values must not be below ``range_threshold``."""
    range_threshold: float | None = None
    key_tables: Sequence[str] = ()
    """Tables whose keys are compared with each other, in both directions."""
    time_pairs: Sequence[tuple[str, str]] = ()
    """Ordered table pairs: the second table should cover the dates in the first."""
    time_threshold: float | None = None
    """Both the maximum allowed percentage of missing days and the day count at or below which a key is sparse."""
    hierarchy_tables: Mapping[str, str] = field(default_factory=dict)
    """Hierarchy table for each dimension (product, location, customer, distr_channel) whose ids should be labelled."""
    coverage_pairs: Sequence[Mapping[str, Any]] = ()
    """``CoverageCheck`` keyword arguments for time checks between daily or interval tables with custom date columns."""

    def checks(self) -> list[Check]:
        """Build the checks for the configured stages, in order."""
        checks: list[Check] = []
        if self.range_threshold is not None:
            checks += [
                RangeCheck(table, column, self.range_threshold)
                for table, column in self.range_columns
            ]
        checks += build_key_checks(self.key_tables)
        if self.time_threshold is not None:
            checks += [
                TimeCheck(table, other, self.time_threshold)
                for table, other in self.time_pairs
            ]
        return checks + [CoverageCheck(**pair) for pair in self.coverage_pairs]

    def dimensions(self) -> dict[Dimension, str]:
        """Return ``hierarchy_tables`` keyed by ``Dimension``. Raise ``ValueError`` for an unknown dimension."""
        known = {dimension.name: dimension for dimension in DIMENSIONS}
        if unknown := [
            name for name in self.hierarchy_tables if name.lower() not in known
        ]:
            raise ValueError(
                f"Unknown dimensions {', '.join(unknown)}; use {', '.join(known)}"
            )
        return {
            known[name.lower()]: table for name, table in self.hierarchy_tables.items()
        }

    def hierarchy(self, source: Warehouse, dimension: Dimension) -> DataFrame:
        """Read a dimension's configured hierarchy table, falling back to its default table."""
        return source[self.dimensions().get(dimension, dimension.table)]

    def hierarchies(self, source: Warehouse) -> dict[Dimension, DataFrame]:
        """Read the hierarchy tables of the configured dimensions."""
        tables = source.tables(*self.hierarchy_tables.values())
        return {
            dimension: tables[name] for dimension, name in self.dimensions().items()
        }


STANDARD_RUN = QualityConfig(
    range_columns=(("prices", "price"), ("promos", "promo_price")),
    range_threshold=0,
    key_tables=("sell_out", "prices", "stock"),
    time_pairs=(("sell_out", "stock"), ("stock", "sell_out")),
    time_threshold=2,
    hierarchy_tables={dimension.name: dimension.table for dimension in DIMENSIONS},
)

_COVERAGE_DATE_COLUMNS = {
    "sell_out": ("period_dt",),
    "stock": ("period_dt",),
    **INTERVAL_COLUMNS,
}

# Check sales and stock against each other, listings and prices, and check price start dates against stock.
COVERAGE_RUN = QualityConfig(
    coverage_pairs=(
        *(
            {
                "table": table,
                "other": other,
                "threshold": 2,
                "other_dates": date_columns,
            }
            for table in ("sell_out", "stock")
            for other, date_columns in _COVERAGE_DATE_COLUMNS.items()
            if other != table
        ),
        {
            "table": "prices",
            "other": "stock",
            "threshold": 2,
            "date": "period_start_dt",
        },
    )
)


@dataclass(frozen=True)
class QualityRun:
    """The result of a run: labelled findings, finding counts per configured stage, skipped checks and export path."""

    findings: DataFrame
    counts: dict[str, int]
    skipped: list[SkippedCheck]
    export_path: str


def export_findings(findings: DataFrame, output_dir: str) -> DataFrame:
    """Publish findings as the CSV table ``data_quality_output``, replacing any previous export, and read them back."""
    return (
        Warehouse(findings.sparkSession, output_dir)
        .target(OUTPUT_TABLE)
        .publish(findings, "csv")
    )


def read_exported_findings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a run's exported findings and restore the original names of the labelled id columns."""
    exported_df = Warehouse(spark, output_dir)[OUTPUT_TABLE]
    labelled_dims = [
        dimension for dimension in DIMENSIONS if dimension.level in exported_df.columns
    ]
    return exported_df.withColumnsRenamed(
        {dim.level_columns(exported_df)[-1]: dim.leaf for dim in labelled_dims}
    )


def run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: QualityConfig = STANDARD_RUN,
    strict: bool = False,
) -> QualityRun:
    """Check the Parquet or CSV tables in ``data_dir`` and export all findings, including every source column.

    Each run starts from scratch and replaces the previous export. Checks that cannot run are skipped and reported,
    or raise if ``strict`` is set. If a dimension's table is missing, its id column keeps its original name. Findings are
    written once and read back from the export, so the result is valid only until the next run replaces it.
    """
    source = Warehouse(spark, data_dir)
    checks = config.checks()
    dimensions = config.dimensions()
    hierarchies = {}
    for (dimension, name), df in zip(
        dimensions.items(), run_concurrently(spark, source.get, dimensions.values())
    ):
        if df is None:
            log.warning(
                "Table %s not found; %s ids stay unlabelled", name, dimension.name
            )
        else:
            hierarchies[dimension] = df

    results = evaluate_checks(spark, source, checks, strict)
    findings = export_findings(
        label_hierarchy_levels(results.findings(), hierarchies), output_dir
    )

    counts = {check.warning_type: 0 for check in checks} | dict(
        count_issues(findings, "warning_type").collect()
    )
    for stage, count in counts.items():
        log.info("%s: %d findings", stage, count)
    return QualityRun(
        findings,
        counts,
        results.skipped,
        Warehouse(spark, output_dir).target(OUTPUT_TABLE).location(),
    )
