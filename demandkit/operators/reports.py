"""Reports on a findings table. Each report aggregates or ranks within partitions before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.wording import severity
from demandkit.model import Dimension
from demandkit.operators.checks import WARNING_TYPES
from demandkit.operators.frames import explode_cases, union_by_name
from demandkit.operators.hierarchies import roll_up
from demandkit.operators.ordering import ascending, take_top_n

_ISSUE_COLUMNS = dict(
    zip(WARNING_TYPES, ("range_issues", "cross_issues", "time_issues"))
)


def count_issues(findings: DataFrame, *group_by: str) -> DataFrame:
    """Count findings as ``issues``, grouped by the ``group_by`` columns, or in total if none are given."""
    return findings.groupBy(*group_by).agg(F.count("*").alias("issues"))


def graded(counts: DataFrame) -> DataFrame:
    """Add a ``severity`` column derived from the ``issues`` count."""
    return counts.withColumn("severity", severity(F.col("issues")))


def summarize(findings: DataFrame) -> DataFrame:
    """Count findings by type, by table and in total, in one pass. The total has a severity and is present even if 0."""
    sections = [
        {"section": "total", "label": F.lit(None).cast("string")},
        {"section": "by_type", "label": F.col("warning_type")},
        {"section": "by_table", "label": F.col("input_table")},
    ]
    counts = count_issues(findings, "warning_type", "input_table").select(
        explode_cases(sections), "issues"
    )
    zero_total = findings.sparkSession.sql("SELECT 'total' AS section, 0L AS issues")
    summary = (
        union_by_name([counts, zero_total])
        .groupBy("section", "label")
        .agg(F.sum("issues").alias("issues"))
    )
    return summary.withColumn(
        "severity", F.when(F.col("section") == "total", severity(F.col("issues")))
    )


def top_tables(findings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the tables or table pairs with the most findings, ranked in ``place``. Ties sort by name, ascending."""
    return take_top_n(
        count_issues(findings, "input_table"),
        [F.desc("issues"), F.asc("input_table")],
        limit,
    )


def get_examples_by_type(
    findings: DataFrame, columns: Sequence[str], limit: int = 3
) -> DataFrame:
    """Return the first ``limit`` findings of each type, ordered by ``columns``, with the row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so this scales to billions of findings per type.
    """
    row_number = F.row_number().over(
        Window.partitionBy("warning_type").orderBy(*ascending(columns))
    )
    return findings.select("warning_type", row_number.alias("place"), *columns).filter(
        F.col("place") <= limit
    )


def preview(findings: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` findings by stage (range, key, time) and then ``columns``, numbered in ``place``."""
    stage = F.array_position(F.lit(list(WARNING_TYPES)), F.col("warning_type"))
    return take_top_n(
        findings.select("warning_type", *columns), [stage, *ascending(columns)], limit
    )


def count_issues_by_level(
    findings: DataFrame, dimension: Dimension, hierarchy: DataFrame
) -> DataFrame:
    """Roll up finding counts by type to every node of a hierarchy. All levels sum to the same total."""
    per_leaf = count_issues(findings, dimension.leaf, "warning_type")
    return roll_up(
        per_leaf, dimension, hierarchy, by=["warning_type"], measures=["issues"]
    )


def build_scorecard(
    findings: DataFrame, dimension: Dimension, hierarchy: DataFrame
) -> DataFrame:
    """Return counts by type, their total and severity per leaf, including unknown leaves and those with no findings."""
    leaves = union_by_name(
        [
            findings.select(dimension.leaf, "warning_type"),
            hierarchy.select(dimension.leaf),
        ]
    )
    counts = leaves.groupBy(dimension.leaf).agg(
        F.expr("bool_or(warning_type IS NULL) AS known"),
        *[
            F.count_if(F.col("warning_type") == warning_type).alias(name)
            for warning_type, name in _ISSUE_COLUMNS.items()
        ],
        F.count("warning_type").alias("issues"),
    )
    return graded(counts)
