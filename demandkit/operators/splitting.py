"""Split intervals into periods and prorate their volumes by day count.

Each row is split independently and directly into the target periods, without exploding to daily rows. The operations
are stateless and need no shuffle, so the same functions work for batch and streaming.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.periods import date_literal, periods_between, time_level
from demandkit.functions.text_dates import cast_date_columns
from demandkit.model import FORECAST_ATTRIBUTES, FORECAST_MEASURES
from demandkit.operators.frames import explode_cases
from demandkit.operators.ordering import ascending, with_global_row_number

START = "period_dt"
END = "period_end_dt"
PIECE_START = "out_period_dt"
PIECE_END = "out_period_end_dt"

OnInvalid = Literal["drop", "keep", "error"]


def has_valid_interval(start: Column | str = START, end: Column | str = END) -> Column:
    """Return a predicate that is true when both dates are non-null and ``start <= end``. It is never null."""
    return F.coalesce(F.to_date(start) <= F.to_date(end), F.lit(False))


def split_intervals(
    df: DataFrame,
    level: str,
    start: str = START,
    end: str = END,
    horizon: dt.date | None = None,
    on_invalid: OnInvalid = "drop",
) -> DataFrame:
    """Explode each row into one row per period that its interval overlaps. Both bounds are inclusive.

    ``out_period_dt`` and ``out_period_end_dt`` hold the period clipped to the interval. If ``horizon`` is set, it caps
    end dates and replaces null ones. ``on_invalid`` controls whether a row with a null date or an end before its start
    is dropped, is kept unsplit, or raises an error.
    """
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f"on_invalid must be one of {get_args(OnInvalid)}, not {on_invalid!r}"
        )
    granularity = time_level(level)
    df = cast_date_columns(df, [start, end])
    start_date = F.to_date(start)
    end_date = F.to_date(end)
    if horizon is not None:
        df = df.filter(start_date.isNull() | (start_date <= date_literal(horizon)))
        end_date = F.least(end_date, date_literal(horizon))

    is_valid = start_date <= end_date
    max_offset = granularity.distance(start_date, end_date)
    period_start = granularity.advance(granularity.start(start_date), F.col("_period"))
    split_start = F.greatest(start_date, period_start)
    split_end = F.least(end_date, granularity.end(period_start))
    if on_invalid == "drop":
        df = df.filter(is_valid)
    elif on_invalid == "keep":
        max_offset = F.when(is_valid, max_offset).otherwise(0)
        split_start = F.when(is_valid, split_start).otherwise(start_date)
        split_end = F.when(is_valid, split_end).otherwise(end_date)
    else:
        error_message = F.format_string(
            "Invalid interval from %s to %s",
            start_date.cast("string"),
            end_date.cast("string"),
        )
        max_offset = F.when(is_valid, max_offset).otherwise(
            F.raise_error(error_message)
        )

    split_df = df.withColumn("_period", F.explode(F.sequence(F.lit(0), max_offset)))
    return split_df.withColumns({PIECE_START: split_start, PIECE_END: split_end}).drop(
        "_period"
    )


def clip_to_window(
    df: DataFrame,
    window_start: dt.date,
    window_end: dt.date,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Return the valid rows that overlap a date window, with the overlap as their output period."""
    bounds = {
        PIECE_START: F.greatest(F.to_date(start), date_literal(window_start)),
        PIECE_END: F.least(F.to_date(end), date_literal(window_end)),
    }
    overlaps_window = (F.to_date(start) <= date_literal(window_end)) & (
        F.to_date(end) >= date_literal(window_start)
    )
    overlapping_rows = cast_date_columns(df, [start, end]).filter(overlaps_window)
    return overlapping_rows.withColumns(bounds).filter(
        F.col(PIECE_START) <= F.col(PIECE_END)
    )


def allocate_by_days(
    split_df: DataFrame,
    measures: Sequence[str] = FORECAST_MEASURES,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Prorate each measure as ``value * split_days / interval_days`` and replace the interval with the split dates.

    A row that spans its entire interval keeps its exact values, so splitting is idempotent.
    """
    split_days = F.datediff(PIECE_END, PIECE_START) + 1
    interval_days = F.datediff(end, start) + 1
    is_partial = split_days != interval_days
    prorated = {
        name: F.when(
            is_partial, F.col(name).cast("double") * split_days / interval_days
        ).otherwise(F.col(name))
        for name in measures
    }
    return split_df.withColumns(
        {**prorated, start: F.col(PIECE_START), end: F.col(PIECE_END)}
    ).drop(PIECE_START, PIECE_END)


def disaccumulate(
    forecast: DataFrame,
    level: str,
    measures: Sequence[str] = FORECAST_MEASURES,
    on_invalid: OnInvalid = "drop",
) -> DataFrame:
    """Disaggregate a forecast to a time level, preserving its columns and totals. Rows are split but never merged."""
    split_df = allocate_by_days(
        split_intervals(forecast, level, on_invalid=on_invalid), measures
    )
    return split_df.toDF(*forecast.columns)


def with_delivery_order(forecast: DataFrame) -> DataFrame:
    """Add a global row number, ``place``, ordered by ids and attributes, then dates, then the remaining columns."""
    columns = [name.lower() for name in forecast.columns]
    sort_keys = [
        *(name for name in columns if "_id" in name or name in FORECAST_ATTRIBUTES),
        START,
        END,
    ]
    return with_global_row_number(
        forecast,
        ascending([*sort_keys, *(name for name in columns if name not in sort_keys)]),
    )


def check_granularity(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Count the rows that cross a period boundary at each level. ``delivered`` is true if there are none."""
    df = cast_date_columns(df, [START, END])
    counts = df.agg(
        *[F.count_if(periods_between(START, END, level) != 0) for level in levels]
    )
    counts = counts.toDF(*[f"_level{index}" for index in range(len(levels))])
    cases = [
        {"time_lvl": level, "crossing_rows": F.col(name)}
        for level, name in zip(levels, counts.columns)
    ]
    return counts.select(explode_cases(cases)).withColumn(
        "delivered", F.col("crossing_rows") == 0
    )


def split_profile(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute split statistics for each level in one scan, counting output rows without generating them."""
    is_valid = has_valid_interval()
    totals = cast_date_columns(df, [START, END]).agg(
        F.count("*").alias("rows_in"),
        F.expr(f"count_if({START} IS NULL OR {END} IS NULL) AS undated_rows"),
        F.expr(f"count_if(to_date({END}) < to_date({START})) AS reversed_rows"),
        F.min(F.when(is_valid, F.to_date(START))).alias("first_dt"),
        F.max(F.when(is_valid, F.to_date(END))).alias("last_dt"),
        F.array(
            *[
                F.sum(F.when(is_valid, periods_between(START, END, level) + 1))
                for level in levels
            ]
        ).alias("_pieces"),
    )
    cases = [
        {"time_lvl": level, "rows_out": F.expr(f"coalesce(_pieces[{i}], 0)")}
        for i, level in enumerate(levels)
    ]
    return totals.select("*", explode_cases(cases)).selectExpr(
        "time_lvl",
        "rows_in",
        "undated_rows",
        "reversed_rows",
        "rows_out",
        "try_divide(rows_out, rows_in) AS expansion_factor",
        "first_dt",
        "last_dt",
    )
