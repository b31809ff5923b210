"""Reconciliation checks that verify a split preserves forecast volumes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import any_of
from demandkit.model import FORECAST_IDS, FORECAST_MEASURES
from demandkit.operators.splitting import has_valid_interval

RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE = 1e-8


class SplitError(RuntimeError):
    """Raised when split rows do not sum to the source totals or have invalid dates."""


@dataclass(frozen=True)
class SplitCounts:
    """Counts of input rows, output rows, and input rows dropped for having an invalid interval."""

    rows_in: int
    rows_out: int
    rows_dropped: int


def _union_source_and_pieces(
    source_df: DataFrame, split_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Union the source and split rows so that a single aggregation can total both without a join."""
    return source_df.select(*columns, F.lit(False).alias("_piece")).union(
        split_df.select(*columns, F.lit(True))
    )


def _sum_where(value: Column, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition & ~F.isnan(value), value)), F.lit(0.0))


def _is_close(
    actual: Column, expected: Column, scale: Column, tolerance: float
) -> Column:
    return F.abs(actual - expected) <= ABSOLUTE_TOLERANCE + tolerance * F.abs(scale)


def reconcile_volumes(
    source_df: DataFrame,
    split_df: DataFrame,
    keys: Sequence[str] = FORECAST_IDS,
    measures: Sequence[str] = FORECAST_MEASURES,
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Return ``source_rows``, ``piece_rows`` and whether each measure's source and split totals match, per key.

    For example, the flag for ``vf_forecast_value`` is ``vf_kept``. Rows dropped by the split count as lost volume.
    """
    is_split_row = F.col("_piece")
    match_flags = []
    for measure in measures:
        expected = _sum_where(F.col(measure), ~is_split_row)
        actual = _sum_where(F.col(measure), is_split_row)
        name = f"{measure.removesuffix('_forecast_value')}_kept"
        match_flags.append(_is_close(actual, expected, expected, tolerance).alias(name))
    per_key = _union_source_and_pieces(source_df, split_df, [*keys, *measures]).groupBy(
        *keys
    )
    return per_key.agg(
        F.count_if(~is_split_row).alias("source_rows"),
        F.count_if(is_split_row).alias("piece_rows"),
        *match_flags,
    )


def validate_split(
    source_df: DataFrame,
    split_df: DataFrame,
    keys: Sequence[str] = FORECAST_IDS,
    measures: Sequence[str] = FORECAST_MEASURES,
    tolerance: float = RELATIVE_TOLERANCE,
) -> SplitCounts:
    """Raise :class:`SplitError` unless all split rows have valid dates and sum to the valid source rows for each key.

    The tolerance is relative to each key's sum of absolute values, so offsetting values cannot fail a valid delivery.
    """
    is_split_row = F.col("_piece")
    is_valid = F.col("_valid")
    is_valid_source = is_valid & ~is_split_row
    has_mismatch = any_of(
        ~_is_close(
            _sum_where(value, is_split_row),
            _sum_where(value, is_valid_source),
            _sum_where(F.abs(value), is_valid_source),
            tolerance,
        )
        for value in map(F.col, measures)
    )
    counters = {
        "rows_in": F.count_if(~is_split_row),
        "rows_out": F.count_if(is_split_row),
        "rows_dropped": F.count_if(~is_split_row & ~is_valid),
        "bad_pieces": F.count_if(is_split_row & ~is_valid),
        "bad_keys": has_mismatch.cast("int"),
    }
    combined = _union_source_and_pieces(
        source_df, split_df, [*keys, *measures, has_valid_interval().alias("_valid")]
    )
    per_key = combined.groupBy(*keys).agg(
        *[counter.alias(name) for name, counter in counters.items()]
    )
    totals = per_key.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in counters]
    ).first()
    if totals.bad_pieces or totals.bad_keys:
        raise SplitError(
            f"{totals.bad_pieces} pieces have invalid dates and {totals.bad_keys} keys changed volume"
        )
    return SplitCounts(totals.rows_in, totals.rows_out, totals.rows_dropped)
