"""Evaluation of data quality checks and formatting of their findings for output."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from demandkit.execution import run_concurrently
from demandkit.functions.columns import get_column_types, quoted
from demandkit.functions.periods import period_start
from demandkit.functions.text_dates import as_date, parse_any_date
from demandkit.model import Dimension
from demandkit.operators.checks import (
    Check,
    CheckError,
    CoverageCheck,
    KeyCheck,
    RangeCheck,
    TimeCheck,
)
from demandkit.operators.frames import conform_to_schema, empty_table, union_by_name
from demandkit.operators.keys import find_orphan_keys
from demandkit.operators.ranges import range_findings
from demandkit.operators.time_checks import check_date_coverage, check_time_consistency

log = logging.getLogger(__name__)

TAG_COLUMNS = ("input_column", "input_table", "input_value", "warning_type", "warning")
_TAG_SCHEMA = "input_column string, input_table string, input_value double, warning_type string, warning string, check_no int"

# In priority order: the standard report takes a finding's date from the first column present.
_REPORT_DATE_COLUMNS = ("period_dt", "period_start_dt", "start_dt")


@dataclass(frozen=True)
class SkippedCheck:
    """A check that could not run, with a short ``status`` code and a human-readable ``reason``."""

    check: Check
    status: str
    reason: str


@dataclass(frozen=True)
class CheckResults:
    """The findings and skipped checks from evaluating a list of checks.

    Each DataFrame in ``parts`` has its own schema: the offending row or key, the applicable tags, and ``check_no``,
    the check's index in the list. The columns depend only on the checks and input schemas, never on the data.
    """

    parts: list[DataFrame]
    skipped: list[SkippedCheck]

    def numbered_findings(self) -> DataFrame:
        """Union all findings, with the offending row or key columns first, then the tags and ``check_no``."""
        findings = union_by_name(self.parts)
        tag_cols = [*TAG_COLUMNS, "check_no"]
        return findings.selectExpr(
            *[quoted(name) for name in findings.columns if name not in tag_cols],
            *tag_cols,
        )

    def findings(self) -> DataFrame:
        """Union all findings, with the offending row or key columns first, then the tags."""
        return self.numbered_findings().drop("check_no")


def evaluate_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Iterable[Check],
    strict: bool = False,
) -> CheckResults:
    """Run checks of any type on named tables, batching those that can share a scan or a shuffle.

    A check whose table or columns are missing is logged and returned as skipped; with ``strict`` it raises
    :class:`CheckError`. Time checks count their missing days eagerly; everything else is evaluated lazily.
    """
    checks = list(checks)
    table_names = sorted({name for check in checks for name in check.tables})
    loaded_tables = {
        name: df
        for name, df in zip(
            table_names, run_concurrently(spark, tables.get, table_names)
        )
        if df is not None
    }

    batches: dict[Hashable, dict[int, Check]] = defaultdict(dict)
    skipped = []
    for check_no, check in enumerate(checks):
        try:
            resolved = _resolve_check(check, loaded_tables)
        except CheckError as error:
            if strict:
                raise
            log.warning("Skipped %s: %s", check, error)
            skipped.append(SkippedCheck(check, error.status, str(error)))
        else:
            batches[_get_batch_key(resolved)][check_no] = resolved

    batch_results = run_concurrently(
        spark, lambda batch: _evaluate_batch(loaded_tables, batch), batches.values()
    )
    return CheckResults(
        [
            *(part for parts in batch_results for part in parts),
            empty_table(spark, _TAG_SCHEMA),
        ],
        skipped,
    )


def _resolve_check(check: Check, tables: Mapping[str, DataFrame]) -> Check:
    if missing_tables := [name for name in check.tables if name not in tables]:
        raise CheckError("missing_table", f"Table {missing_tables[0]} not found")
    return check.resolve(tables)


def _get_batch_key(check: Check) -> Hashable:
    """Return a grouping key shared by resolved checks that can be evaluated in a single pass."""
    match check:
        case RangeCheck():
            return RangeCheck, check.table
        case KeyCheck():
            return KeyCheck
        case TimeCheck():
            return (
                TimeCheck,
                frozenset(check.tables),
                frozenset(check.keys),
                check.dates,
            )
        case CoverageCheck():
            return CoverageCheck, repr(check.grains)


def _evaluate_batch(
    tables: Mapping[str, DataFrame], batch: Mapping[int, Check]
) -> list[DataFrame]:
    match next(iter(batch.values())):
        case RangeCheck(table=name):
            return [range_findings(tables[name], batch)]
        case KeyCheck():
            return [find_orphan_keys(tables, batch)]
        case TimeCheck():
            return check_time_consistency(tables, batch)
        case CoverageCheck():
            return [check_date_coverage(tables, batch)]


def select_findings(findings: DataFrame, schema: str) -> DataFrame:
    """Conform findings from any checks to a DDL schema, parsing ``period_dt`` if it is a string (e.g. from CSV)."""
    if isinstance(get_column_types(findings).get("period_dt"), StringType):
        findings = findings.withColumn("period_dt", parse_any_date("period_dt"))
    return conform_to_schema(findings, schema)


def label_hierarchy_levels(
    findings: DataFrame, hierarchies: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Rename leaf ids by hierarchy level, e.g. ``product_id`` becomes ``product_lvl_id8`` with ``product_lvl`` = 8.

    Only the hierarchy schemas are read. Dimensions whose id column is missing from the findings are skipped.
    """
    column_types = get_column_types(findings)
    matched_hierarchies = {
        dimension: hierarchy
        for dimension, hierarchy in hierarchies.items()
        if dimension.leaf in column_types
    }
    level_cols = {}
    for dimension, hierarchy in matched_hierarchies.items():
        level = dimension.leaf_level(hierarchy)
        level_cols[f"{dimension.node}{level}"] = _cast_id_to_bigint(
            dimension.leaf, column_types
        )
        level_cols[dimension.level] = F.lit(level)
    return (
        findings.withColumns(level_cols).drop(
            *[dimension.leaf for dimension in matched_hierarchies]
        )
        if matched_hierarchies
        else findings
    )


def standard_report(
    results: CheckResults,
    hierarchies: Mapping[Dimension, DataFrame],
    time_level: str = "D",
) -> DataFrame:
    """Return findings in a fixed schema: a node id and a level per dimension, ``period_dt``, and the five tags.

    ``period_dt`` is the finding's date or start date, truncated to the start of its ``time_level`` period.
    """

    def select_report_columns(df: DataFrame) -> DataFrame:
        column_types = get_column_types(df)
        id_cols = [
            _cast_id_to_bigint(dim.leaf, column_types).alias(dim.node)
            for dim in hierarchies
            if dim.leaf in column_types
        ]
        date_cols = [
            as_date(F.col(name), column_types[name]).alias("period_dt")
            for name in _REPORT_DATE_COLUMNS
            if name in column_types
        ]
        return df.select(
            *id_cols,
            *date_cols[:1],
            *[tag for tag in TAG_COLUMNS if tag in column_types],
        )

    node_cols = [dimension.node for dimension in hierarchies]
    empty_report = empty_table(
        results.parts[0].sparkSession,
        ", ".join(["period_dt date", *[f"{name} bigint" for name in node_cols]]),
    )
    return union_by_name(
        [empty_report, *map(select_report_columns, results.parts)]
    ).select(
        *node_cols,
        *[
            F.lit(dimension.leaf_level(hierarchy)).alias(dimension.level)
            for dimension, hierarchy in hierarchies.items()
        ],
        period_start("period_dt", time_level).alias("period_dt"),
        *TAG_COLUMNS,
    )


def _cast_id_to_bigint(name: str, column_types: Mapping[str, DataType]) -> Column:
    """Cast an id to ``bigint``. Fractional ids raise an error, as truncation would silently refer to another member."""
    value = F.col(name)
    if isinstance(column_types[name], IntegralType):
        return value.cast("bigint")
    error_expr = F.raise_error(
        F.concat(F.lit(f"{name} is not a whole number: "), value.cast("string"))
    )
    return F.when(value.cast("double") % 1 != 0, error_expr).otherwise(
        value.cast("bigint")
    )
