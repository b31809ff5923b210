"""Range checks, implemented as filters that push down to the scan. They need no shuffle and support streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import any_of, literal_at, quoted
from demandkit.functions.wording import format_two_decimals
from demandkit.operators.checks import RangeCheck


def violates(check: RangeCheck) -> Column:
    """Return a predicate matching out-of-range values. Nulls, NaNs and values equal to the threshold pass the check."""
    value = F.col(quoted(check.column))
    # Spark orders NaN above every number.
    return (
        (value > check.threshold) & ~F.isnan(value)
        if check.upper
        else value < check.threshold
    )


def range_findings(
    df: DataFrame, checks: Mapping[int, RangeCheck], value_column: str | None = None
) -> DataFrame:
    """Return each invalid row in full, once per failed check, with tags and ``check_no``. All checks share one scan.

    The warning includes the out-of-range value. If ``value_column`` is set, the value is also added as that column.
    """
    check_list = list(checks.values())
    values = F.array(
        *[
            F.when(violates(check), F.expr(f"double({quoted(check.column)})"))
            for check in check_list
        ]
    )
    invalid_rows = df.filter(any_of(map(violates, check_list)))
    failures = invalid_rows.select(
        "*", F.posexplode(values).alias("_check", "_value")
    ).filter("_value IS NOT NULL")

    warning = F.concat(
        literal_at("_check", [f"Value {check.column}=" for check in check_list]),
        format_two_decimals("_value"),
        literal_at(
            "_check",
            [
                f" is {_violation_direction(check)} threshold {check.threshold} in {check.table}"
                for check in check_list
            ],
        ),
    )
    tags = {
        "input_column": literal_at("_check", [check.column for check in check_list]),
        "input_table": literal_at("_check", [check.table for check in check_list]),
        "input_value": literal_at(
            "_check", [float(check.threshold) for check in check_list]
        ),
        "warning_type": F.lit(RangeCheck.warning_type),
        "warning": warning,
        "check_no": literal_at("_check", checks),
    }
    extra_columns = {value_column: F.col("_value")} if value_column else {}
    return failures.withColumns(extra_columns | tags).drop("_check", "_value")


def _violation_direction(check: RangeCheck) -> str:
    return "above" if check.upper else "below"
