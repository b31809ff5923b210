"""Streaming data quality checks that update their findings as sales and stock data arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.periods import MONDAY_WEEKS, period_start
from demandkit.model import PRODUCT_LOCATION, Dimension
from demandkit.operators.checks import RangeCheck
from demandkit.operators.findings import TAG_COLUMNS
from demandkit.operators.frames import explode_cases, union_by_name
from demandkit.operators.ranges import range_findings, violates
from demandkit.operators.reports import graded
from demandkit.sources.versions import KeyedTable
from demandkit.streaming.sinks import Destination, LiveTable, append_rows, upsert_rows


def monitor_ranges(
    stream_df: DataFrame,
    checks: Sequence[RangeCheck],
    keep_columns: Sequence[str],
    destination: Destination,
) -> LiveTable:
    """Append ``keep_columns``, ``bad_value`` and tags to ``range_findings`` for each row and check it fails."""
    findings_df = range_findings(
        stream_df, dict(enumerate(checks)), value_column="bad_value"
    )
    return append_rows(
        findings_df.select(*keep_columns, "bad_value", *TAG_COLUMNS),
        destination,
        "range_findings",
    )


def monitor_weekly_severity(
    streams: Mapping[str, DataFrame],
    checks: Sequence[RangeCheck],
    destination: Destination,
) -> LiveTable:
    """Maintain ``weekly_severity``: row count, failure count and severity per table and Monday-based week."""
    checked_df = union_by_name(
        streams[check.table]
        .filter("period_dt IS NOT NULL")
        .select(
            F.lit(check.table).alias("input_table"),
            period_start("period_dt", MONDAY_WEEKS).alias("week_start"),
            violates(check).alias("_failed"),
        )
        for check in checks
    )
    weekly_key = ["input_table", "week_start"]
    counts_df = checked_df.groupBy(*weekly_key).agg(
        F.count("*").alias("checked_rows"), F.count_if("_failed").alias("issues")
    )
    return upsert_rows(counts_df, weekly_key, destination, "weekly_severity", graded)


def monitor_unknown_members(
    facts_df: DataFrame,
    hierarchies: Mapping[Dimension, DataFrame],
    destination: Destination,
) -> LiveTable:
    """Maintain ``unknown_members``: row counts and date ranges for IDs that are null or missing from their hierarchy.

    Rows are aggregated per member before the join, so only members updated in the micro-batch are looked up.
    """
    member_key = ["dimension", "member_id"]
    known_members_df = union_by_name(
        hierarchy_df.select(F.lit(dimension.name), dimension.leaf, F.lit(True)).toDF(
            *member_key, "_known"
        )
        for dimension, hierarchy_df in hierarchies.items()
    )
    cases = [
        {"dimension": dimension.name, "member_id": F.col(dimension.leaf)}
        for dimension in hierarchies
    ]
    member_stats_df = (
        facts_df.select(explode_cases(cases), "period_dt")
        .groupBy(*member_key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("period_dt").alias("first_dt"),
            F.max("period_dt").alias("last_dt"),
        )
    )

    def flag_unknown_members(updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.join(known_members_df, member_key, "left")
            .withColumn(KeyedTable.LIVE, F.isnull("_known"))
            .drop("_known")
        )

    return upsert_rows(
        member_stats_df,
        member_key,
        destination,
        "unknown_members",
        flag_unknown_members,
    )


def monitor_missing_periods(
    sales_df: DataFrame, stock_df: DataFrame, destination: Destination
) -> LiveTable:
    """Maintain ``missing_periods``: product-location days with sales but no stock record, retracted when one arrives.

    The streams are unioned and aggregated rather than joined, so arrival order does not matter. The state has one
    entry per product, location and week, holding a sales row count per weekday and a bitmask of weekdays with stock.
    """
    daily_key = [*PRODUCT_LOCATION, "period_dt"]
    events_df = sales_df.selectExpr(*daily_key, "true AS _sale").union(
        stock_df.selectExpr(*daily_key, "false")
    )
    grouped = events_df.withColumn(
        "_weekday", F.expr("coalesce(weekday(period_dt), 0)")
    ).groupBy(*PRODUCT_LOCATION, F.expr("date_sub(period_dt, _weekday) AS _monday"))
    count_columns = [f"_sold{weekday}" for weekday in range(7)]
    state_df = grouped.agg(
        F.expr("bit_or(if(_sale, 0, shiftleft(1, _weekday))) AS _stocked"),
        *[
            F.expr(f"count_if(_sale AND _weekday = {weekday}) AS {name}")
            for weekday, name in enumerate(count_columns)
        ],
    )

    def flag_missing_stock_days(updates_df: DataFrame) -> DataFrame:
        daily_df = updates_df.select(
            "*", F.posexplode(F.array(*count_columns)).alias("_weekday", "sale_rows")
        ).filter("sale_rows > 0")
        return daily_df.selectExpr(
            *PRODUCT_LOCATION,
            "date_add(_monday, _weekday) AS period_dt",
            "sale_rows",
            f"getbit(_stocked, _weekday) = 0 AS {KeyedTable.LIVE}",
        )

    return upsert_rows(
        state_df, daily_key, destination, "missing_periods", flag_missing_stock_days
    )


def monitor_sparse_keys(
    facts_df: DataFrame,
    destination: Destination,
    keys: Sequence[str] = PRODUCT_LOCATION,
) -> LiveTable:
    """Maintain ``sparse_keys``: keys with no nulls and at most two distinct dates, retracted when a third arrives.

    The state holds five aggregates per key instead of the set of dates. The sum of ``(day - first) * (last - day)``
    over a key's rows is zero if and only if no day lies strictly between the first and last. That sum is derived from
    the count, sum and sum of squares of the days, using decimals to keep it exact.
    """
    epoch_day = "bigint(unix_date(period_dt))"
    state_df = (
        facts_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.min("period_dt").alias("first_dt"),
            F.max("period_dt").alias("last_dt"),
            F.expr("cast(count(period_dt) AS decimal(20, 0)) AS _rows"),
            F.expr(f"sum(cast({epoch_day} AS decimal(12, 0))) AS _sum"),
            F.expr(
                f"sum(cast({epoch_day} * {epoch_day} AS decimal(20, 0))) AS _squares"
            ),
        )
    )
    first_day = "bigint(unix_date(first_dt))"
    last_day = "bigint(unix_date(last_dt))"

    def flag_sparse_keys(updates_df: DataFrame) -> DataFrame:
        return updates_df.selectExpr(
            *keys,
            "CASE WHEN _rows = 0 THEN 0 WHEN first_dt = last_dt THEN 1 ELSE 2 END AS period_count",
            "first_dt",
            "last_dt",
            f"_rows = 0 OR _sum * ({first_day} + {last_day}) - _squares - _rows * ({first_day} * {last_day}) = 0 AS {KeyedTable.LIVE}",
        )

    return upsert_rows(state_df, keys, destination, "sparse_keys", flag_sparse_keys)
