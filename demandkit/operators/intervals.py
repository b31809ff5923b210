"""Operations on closed date intervals per key, stored in the columns ``first_dt`` and ``last_dt``.

Intervals are never exploded into days, so open-ended intervals have no extra cost. Rows are aggregated by key and
date before any window function is applied. Window partition size is therefore bounded by the number of calendar days,
regardless of how many input rows a key has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.execution import stash
from demandkit.functions.columns import get_column_types, quoted
from demandkit.functions.periods import date_literal
from demandkit.functions.text_dates import as_date
from demandkit.operators.frames import union_by_name
from demandkit.operators.joins import null_safe_join, lookup_join

MAX_DATE = dt.date.max

_JOIN_BLOCK_DAYS = 32


def select_valid_intervals(
    df: DataFrame,
    keep_cols: Sequence[str],
    start_col: str,
    end_col: str,
    open_end: dt.date | None = MAX_DATE,
) -> DataFrame:
    """Select ``keep_cols``, ``first_dt`` and ``last_dt`` for rows that cover at least one day.

    Null end dates default to ``open_end``; with ``open_end=None`` those rows are dropped as invalid. Strings are parsed.
    """
    types = get_column_types(df)
    start, end = (
        as_date(F.col(quoted(name)), types[name.lower()])
        for name in (start_col, end_col)
    )
    if open_end is not None:
        end = F.coalesce(end, date_literal(open_end))
    return df.select(*keep_cols, start.alias("first_dt"), end.alias("last_dt")).filter(
        "first_dt <= last_dt"
    )


def clip(intervals: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Clip intervals to an inclusive date range, dropping those entirely outside it."""
    bounds = {
        "first_dt": F.greatest("first_dt", date_literal(start_date)),
        "last_dt": F.least("last_dt", date_literal(end_date)),
    }
    return intervals.withColumns(bounds).filter("first_dt <= last_dt")


def covers(date_col: str) -> Column:
    """Return a join condition that is true when the interval contains ``date_col``."""
    return F.expr(f"{quoted(date_col)} BETWEEN first_dt AND last_dt")


def coalesce_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent or overlapping intervals per key. Start dates must be unique within each key."""
    window = Window.partitionBy(*keys).orderBy("first_dt")
    prev_max_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = F.when(F.datediff("first_dt", prev_max_end) <= 1, 0).otherwise(1)
    return (
        intervals.withColumn("_opens", starts_new_run)
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            *aggregates,
        )
        .drop("_run")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals into the fewest disjoint intervals that cover the same days."""
    return coalesce_intervals(
        intervals.groupBy(*keys, "first_dt").agg(F.max("last_dt").alias("last_dt")),
        keys,
    )


def build_overlap_timeline(
    interval_sets: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Split each key's overall date range into segments at every interval boundary in ``interval_sets``.

    The result has one column per interval set, named after it, that counts the set's intervals covering the segment.
    """
    deltas = "inline(array(struct(first_dt AS day, 1 AS step), struct(date_add(last_dt, 1) AS day, -1 AS step)))"
    events = union_by_name(
        df.selectExpr(*keys, f"{deltas} AS (first_dt, {name})")
        for name, df in interval_sets.items()
    )
    changes = events.groupBy(*keys, "first_dt").agg(
        *[F.expr(f"sum(coalesce({name}, 0)) AS {name}") for name in interval_sets]
    )
    window = Window.partitionBy(*keys).orderBy("first_dt")
    return changes.select(
        *keys,
        "first_dt",
        F.date_sub(F.lead("first_dt").over(window), 1).alias("last_dt"),
        *[F.sum(name).over(window).alias(name) for name in interval_sets],
    ).filter("last_dt IS NOT NULL")


def find_gaps_and_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal gaps and overlaps within each key's date range, labelled by ``kind``."""
    segments = build_overlap_timeline({"depth": intervals}, keys).filter("depth <> 1")
    labelled = segments.withColumn("kind", F.expr("if(depth = 0, 'gap', 'overlap')"))
    merged = coalesce_intervals(
        labelled, [*keys, "kind"], F.max("depth").alias("max_depth")
    )
    return merged.select(*keys, "first_dt", "last_dt", "kind", "max_depth")


def subtract_intervals(
    intervals: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal date ranges covered by ``intervals`` but not by ``exclusions``."""
    segments = build_overlap_timeline({"kept": intervals, "removed": exclusions}, keys)
    return coalesce_intervals(segments.filter("kept > 0 AND removed = 0"), keys)


def join_point_in_interval(
    df: DataFrame,
    date_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    typical: DataFrame | None = None,
) -> DataFrame:
    """Range join each row to the intervals that share its key and contain its ``date_col``.

    A date block is added to the join key, so a row is compared only with the intervals that overlap its block, however
    many the key has. Blocks span the 1st to 99th percentile of the dates in ``typical`` (``df`` by default); dates outside
    that range are clamped to the first or last block. This bounds the number of blocks for an open-ended interval.
    """
    typical = df if typical is None else typical
    bounds = typical.agg(
        F.percentile_approx(F.unix_date(quoted(date_col)), [0.01, 0.99], 1000)
    ).first()[0] or (0, 0)

    def block_index(name: str) -> Column:
        return F.expr(
            f"least(greatest(unix_date({quoted(name)}), {bounds[0]}), {bounds[1]}) DIV {_JOIN_BLOCK_DAYS}"
        )

    exploded = intervals.withColumn(
        "_block", F.explode(F.sequence(block_index("first_dt"), block_index("last_dt")))
    )
    df, typical = (
        table.withColumn("_block", block_index(date_col)) for table in (df, typical)
    )
    return lookup_join(
        df,
        stash(exploded),
        [*keys, "_block"],
        where=covers(date_col),
        keyed_like=typical,
    ).drop("_block")


def resolve_effective_values(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return disjoint segments with their effective value, chosen by latest start date and then by lowest value.

    When a short interval ends, the longer one it overrode takes effect again. Intervals that share a start or end date,
    such as all open-ended ones, are first trimmed so that they no longer overlap. This limits join fan-out.
    """
    candidates = intervals.groupBy(
        *keys, F.col("first_dt").alias("_start"), "last_dt"
    ).agg(F.min(value_col).alias(value_col))
    longest_first = Window.partitionBy(*keys, "_start").orderBy(F.desc("last_dt"))
    trimmed_start = F.coalesce(
        F.date_add(F.lead("last_dt").over(longest_first), 1), "_start"
    )
    trimmed_end = F.date_sub(
        F.lead("_start").over(Window.partitionBy(*keys, "last_dt").orderBy("_start")), 1
    )
    trimmed = candidates.withColumns(
        {"first_dt": trimmed_start, value_col: F.min(value_col).over(longest_first)}
    )
    trimmed = trimmed.withColumn("last_dt", F.least("last_dt", trimmed_end)).filter(
        "first_dt <= last_dt"
    )

    renames = {"first_dt": "_from", "last_dt": "_to"}
    segments = (
        build_overlap_timeline({"depth": intervals}, keys)
        .filter("depth > 0")
        .withColumnsRenamed(renames)
    )
    return (
        join_point_in_interval(
            segments,
            "_from",
            trimmed,
            keys,
            typical=intervals.withColumnsRenamed(renames),
        )
        .groupBy(*keys, F.col("_from").alias("first_dt"), F.col("_to").alias("last_dt"))
        .agg(F.max_by(value_col, "_start").alias(value_col))
    )


def find_conflicting_overlaps(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per pair of distinct, overlapping records of a key that differ in ``value_col`` (must be non-null).

    The result has the overlapping date range, ``low_{value_col}`` and ``high_{value_col}``. Two intervals overlap if and only
    if one contains the other's start. Each record is therefore joined to the start dates it contains that have another value,
    then to the records starting there. Non-overlapping records are never paired, and hot keys are distributed by start date.
    """
    records = intervals.select(*keys, "first_dt", "last_dt", value_col).distinct()
    starts = intervals.groupBy(*keys, F.col("first_dt").alias("_start")).agg(
        F.min(value_col).alias("_lowest"), F.max(value_col).alias("_highest")
    )
    value_differs = F.expr(f"{value_col} <> _lowest OR {value_col} <> _highest")
    earlier = lookup_join(
        records,
        starts,
        keys,
        where=covers("_start") & value_differs,
        keyed_like=intervals,
    )
    later = records.selectExpr(
        *keys, "first_dt AS _start", "last_dt AS _end", f"{value_col} AS _other"
    )
    # Records with the same start date match in both directions; keep only the pair with the lower value on the left.
    dedup_condition = F.expr(
        f"{value_col} < _other OR ({value_col} > _other AND first_dt < _start)"
    )
    return null_safe_join(
        earlier, later, [*keys, "_start"], where=dedup_condition
    ).selectExpr(
        *keys,
        "_start AS first_dt",
        "least(last_dt, _end) AS last_dt",
        f"least({value_col}, _other) AS low_{value_col}",
        f"greatest({value_col}, _other) AS high_{value_col}",
    )
