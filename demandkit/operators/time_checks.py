"""Time consistency checks: dates present in one table but missing from another, and keys with insufficient history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions import day_sets
from demandkit.functions.columns import any_null, quoted
from demandkit.functions.text_dates import cast_date_columns
from demandkit.functions.wording import percentage
from demandkit.operators.calendars import (
    BLOCK_COLUMN,
    DAY_MASK_COLUMN,
    MISSING,
    Calendar,
    encode_coverage_intervals,
    explode_days,
    find_consecutive_day_ranges,
    encode_recorded_days,
)
from demandkit.operators.checks import CoverageCheck, TimeCheck, pair_label
from demandkit.operators.frames import explode_cases
from demandkit.operators.intervals import select_valid_intervals

TablePair = tuple[str, str]


def missing_periods(calendar: Calendar, pairs: Iterable[TablePair]) -> DataFrame:
    """For each ordered pair, return every key and ``period_dt`` present in the first table but not the second."""
    return explode_days(calendar.compare(pairs), MISSING).select(
        "input_table", *calendar.keys, "period_dt"
    )


def count_missing_days(
    calendar: Calendar, pairs: Iterable[TablePair]
) -> dict[TablePair, tuple[int, int]]:
    """For each ordered pair, count the first table's distinct key-days as (missing from the second, total)."""
    pairs = list(dict.fromkeys(pairs))
    totals = calendar.frame.agg(*_missing_and_total_counts(calendar, pairs)).first()
    return {
        pair: (missing or 0, total or 0)
        for pair, (missing, total) in zip(pairs, totals)
    }


def check_missing_share(
    calendar: Calendar, checks: Mapping[int, TimeCheck], date_column: str = "period_dt"
) -> DataFrame:
    """Return all missing days for checks whose missing percentage exceeds the threshold, with tags and ``check_no``.

    Percentages are computed eagerly, so pass a checkpointed calendar. Days are exploded only for failed checks.
    """
    totals = count_missing_days(calendar, [check.tables for check in checks.values()])
    cases = []
    for check_no, check in checks.items():
        missing, total = totals[check.tables]
        missing_pct = missing / total * 100 if total else 0.0
        cases.append(
            {
                MISSING: (
                    calendar.missing(*check.tables)
                    if missing_pct > check.threshold
                    else F.expr("0L")
                ),
                "input_table": pair_label(*check.tables),
                "input_value": float(check.threshold),
                "warning_type": check.warning_type,
                "warning": _format_missing_warning(check, missing, missing_pct),
                "check_no": check_no,
            }
        )
    keys = [quoted(key) for key in calendar.keys]
    days = explode_days(
        calendar.frame.select(*keys, BLOCK_COLUMN, explode_cases(cases)),
        MISSING,
        into=date_column,
    )
    return days.select(
        *keys,
        quoted(date_column),
        "input_table",
        "input_value",
        "warning_type",
        "warning",
        "check_no",
    )


def check_sparse_keys(calendar: Calendar, checks: Mapping[int, TimeCheck]) -> DataFrame:
    """Return keys with at most ``max_periods`` dates in each resolved check's first table, with tags and ``check_no``.

    Keys containing nulls are excluded. Null dates are not counted, so a key with only null dates is sparse.
    """
    keys = [quoted(key) for key in calendar.keys]
    counts = [
        F.expr(
            f"sum(if({BLOCK_COLUMN} IS NULL, 0, bit_count({mask}))) FILTER (WHERE {mask} <> 0) AS {mask}"
        )
        for mask in sorted({calendar.column(check.table) for check in checks.values()})
    ]
    cases = [
        {
            "input_table": check.table,
            "input_value": float(check.max_periods),
            "warning_type": check.warning_type,
            "warning": f"ID appears in {check.max_periods} or fewer time periods in {check.table}",
            "check_no": F.when(
                F.col(calendar.column(check.table)) <= check.max_periods, check_no
            ),
        }
        for check_no, check in checks.items()
    ]
    per_key = (
        calendar.frame.filter(~any_null(calendar.keys)).groupBy(*keys).agg(*counts)
    )
    return per_key.select(*keys, explode_cases(cases)).filter("check_no IS NOT NULL")


def check_time_consistency(
    tables: Mapping[str, DataFrame], checks: Mapping[int, TimeCheck]
) -> list[DataFrame]:
    """Find missing days and sparse keys for resolved checks that compare the same two tables on the same columns."""
    first_check = next(iter(checks.values()))
    date_column, *extra_date_columns = first_check.dates
    inputs = {
        name: cast_date_columns(tables[name], first_check.dates)
        for name in first_check.tables
    }
    calendar = Calendar.of_facts(
        inputs, [*first_check.keys, *extra_date_columns], date_column
    ).checkpointed()
    return [
        check_missing_share(calendar, checks, date_column),
        check_sparse_keys(calendar.regrouped(first_check.keys), checks),
    ]


def check_date_coverage(
    tables: Mapping[str, DataFrame], checks: Mapping[int, CoverageCheck]
) -> DataFrame:
    """Return uncovered days for resolved checks sharing grains, with ``grain``, ``missing_pct``, tags and ``check_no``.

    All tables share one calendar. Its totals are computed eagerly, and days are exploded only where a check fails.
    """
    first_check = next(iter(checks.values()))
    inputs: dict[str, DataFrame] = {}

    def register_input(name: str, *date_columns: str) -> str:
        df = cast_date_columns(tables[name], date_columns)
        keys = first_check.keys
        label = " ".join([name, *date_columns])
        if len(date_columns) == 1:
            inputs[label] = encode_recorded_days(df, keys, *date_columns)
        else:
            inputs[label] = encode_coverage_intervals(
                select_valid_intervals(df, keys, *date_columns), keys
            )
        return label

    pairs = [
        (
            register_input(check.table, check.date),
            register_input(check.other, *check.other_dates),
        )
        for check in checks.values()
    ]
    calendar = Calendar.of(inputs, first_check.keys, first_check.grains).checkpointed()
    totals = dict(
        calendar.frame.groupBy("grain")
        .agg(F.array(*_missing_and_total_counts(calendar, pairs)))
        .collect()
    )

    cases = []
    for index, ((check_no, check), pair) in enumerate(zip(checks.items(), pairs)):
        for grain in first_check.grains:
            missing, total = totals[grain][index] if totals else (0, 0)
            missing_pct = missing / total * 100 if total else 0.0
            is_failure = F.lit(missing_pct > check.threshold) & (
                F.col("grain") == grain
            )
            cases.append(
                {
                    MISSING: F.when(is_failure, calendar.missing(*pair)),
                    "missing_pct": missing_pct,
                    "input_table": pair_label(*check.tables),
                    "input_value": float(check.threshold),
                    "warning_type": check.warning_type,
                    "warning": _format_missing_warning(check, missing, missing_pct),
                    "check_no": check_no,
                }
            )
    keys = [quoted(key) for key in calendar.keys]
    days = explode_days(
        calendar.frame.select(*keys, BLOCK_COLUMN, explode_cases(cases)), MISSING
    )
    return days.select(*keys, "period_dt", *list(cases[0])[1:])


def _missing_and_total_counts(
    calendar: Calendar, pairs: Iterable[TablePair]
) -> list[Column]:
    return [
        F.array(
            day_sets.count_days(calendar.missing(table, other)),
            day_sets.count_days(calendar.column(table)),
        )
        for table, other in pairs
    ]


def _format_missing_warning(
    check: TimeCheck | CoverageCheck, missing_count: int, missing_pct: float
) -> str:
    return f"{missing_count} records ({missing_pct:.1f}%) from {check.table} missing in {check.other}"


def missing_share_by_key(
    calendar: Calendar, pairs: Iterable[TablePair], threshold: float
) -> DataFrame:
    """Return the keys whose percentage of missing days exceeds ``threshold``."""
    return (
        calendar.compare(pairs)
        .groupBy("input_table", *calendar.keys)
        .agg(
            day_sets.count_days(DAY_MASK_COLUMN).alias("periods"),
            day_sets.count_days(MISSING).alias("missing_periods"),
        )
        .withColumn(
            "missing_pct", percentage(F.col("missing_periods"), F.col("periods"))
        )
        .filter(F.col("missing_pct") > threshold)
    )


def missing_share_by_week(
    calendar: Calendar, pairs: Iterable[TablePair], threshold: float
) -> DataFrame:
    """Return the percentage of missing key-days per week (starting Monday) and whether it exceeds ``threshold``."""
    weeks = calendar.compare(pairs).withColumn(
        "_week", F.expr(f"explode(sequence(0, {day_sets.BLOCK_WEEKS - 1}))")
    )
    week_mask = day_sets.week_mask("_week")
    return (
        weeks.groupBy(
            "input_table", F.expr(f"date_add({BLOCK_COLUMN}, 7 * _week) AS week_start")
        )
        .agg(
            day_sets.count_days(week_mask.bitwiseAND(F.col(DAY_MASK_COLUMN))).alias(
                "total_keys"
            ),
            day_sets.count_days(week_mask.bitwiseAND(F.col(MISSING))).alias(
                "missing_keys"
            ),
        )
        .filter("total_keys > 0")
        .withColumn(
            "missing_pct", percentage(F.col("missing_keys"), F.col("total_keys"))
        )
        .withColumn("over_threshold", F.col("missing_pct") > threshold)
    )


def find_missing_date_ranges(
    calendar: Calendar, pairs: Iterable[TablePair]
) -> DataFrame:
    """Return maximal ranges of consecutive missing days per ordered pair and key, excluding keys containing nulls."""
    comparison = calendar.compare(pairs).filter(~any_null(calendar.keys))
    date_ranges = find_consecutive_day_ranges(
        comparison, ["input_table", *calendar.keys], MISSING
    )
    return date_ranges.withColumn("run_days", F.datediff("last_dt", "first_dt") + 1)


def find_history_gaps(calendar: Calendar, table: str) -> DataFrame:
    """Return the gaps between each key's first and last date in ``table``, excluding keys containing nulls."""
    date_ranges = find_consecutive_day_ranges(
        calendar.frame.filter(~any_null(calendar.keys)),
        calendar.keys,
        calendar.column(table),
    )
    next_start = F.lead("first_dt").over(
        Window.partitionBy(*calendar.keys).orderBy("first_dt")
    )
    gaps = date_ranges.select(
        *calendar.keys,
        F.date_add("last_dt", 1).alias("first_dt"),
        F.date_sub(next_start, 1).alias("last_dt"),
    )
    return gaps.filter("last_dt IS NOT NULL").withColumn(
        "gap_days", F.datediff("last_dt", "first_dt") + 1
    )


def compute_coverage_by_key(calendar: Calendar, table: str, other: str) -> DataFrame:
    """Return ``days``, ``missing_days`` (absent from ``other``) and ``first_missing_dt`` for each key in ``table``."""
    return (
        calendar.compare([(table, other)])
        .groupBy(*calendar.keys)
        .agg(
            day_sets.count_days(DAY_MASK_COLUMN).alias("days"),
            day_sets.count_days(MISSING).alias("missing_days"),
            F.min(day_sets.earliest_day(BLOCK_COLUMN, MISSING)).alias(
                "first_missing_dt"
            ),
        )
    )
