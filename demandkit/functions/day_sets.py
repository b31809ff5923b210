"""Sets of days encoded as bitmasks, so a key's days can be aggregated with ``bit_or`` and compared with ``&``.

Dates are bucketed into blocks of nine Monday-to-Sunday weeks. A block is identified by its start date, and bit ``i``
of a ``bigint`` represents the date ``i`` days later. The functions here take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandkit.functions.columns import quoted

BLOCK_WEEKS = 9
BLOCK_DAYS = 7 * BLOCK_WEEKS

# 1970-01-05, in days since the Unix epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def _position(date_col: str) -> str:
    return (
        f"pmod(unix_date({quoted(date_col)}) - {_FIRST_MONDAY_EPOCH_DAY}, {BLOCK_DAYS})"
    )


def _block(date_col: str) -> str:
    return f"date_sub({quoted(date_col)}, {_position(date_col)})"


def _first_days_mask_sql(count_sql: str) -> str:
    return f"~shiftleft(-1L, least(greatest({count_sql}, 0), {BLOCK_DAYS}))"


def block_index(date_col: str) -> Column:
    """Return the start date of the block containing ``date_col``. Null dates map to the null block."""
    return F.expr(_block(date_col))


def blocks_between(start_col: str, end_col: str) -> Column:
    """Return an array of the blocks that overlap an interval, each in days since the Unix epoch."""
    return F.expr(
        f"sequence(unix_date({_block(start_col)}), unix_date({quoted(end_col)}), {BLOCK_DAYS})"
    )


def single_day_mask(date_col: str) -> Column:
    """Return a mask with only the bit for ``date_col`` set in its block. A null date is bit 0 of the null block."""
    return F.expr(f"shiftleft(1L, coalesce({_position(date_col)}, 0))")


def mask_through(block_col: str, end_col: str) -> Column:
    """Return a mask of the block's days up to and including ``end_col``, or an empty mask if either is null."""
    return F.expr(
        _first_days_mask_sql(f"datediff({quoted(end_col)}, {quoted(block_col)}) + 1")
    )


def mask_between(block_col: str, start_col: str, end_col: str) -> Column:
    """Return a mask of the block's days from ``start_col`` to ``end_col``, inclusive."""
    before_start_mask = F.expr(
        _first_days_mask_sql(f"datediff({quoted(start_col)}, {quoted(block_col)})")
    )
    return subtract_days(mask_through(block_col, end_col), before_start_mask)


def subtract_days(mask: Column, excluded_mask: Column) -> Column:
    """Return the days in ``mask`` that are not in ``excluded_mask``."""
    return mask.bitwiseAND(F.bitwise_not(excluded_mask))


def week_mask(week_col: str) -> Column:
    """Return a mask of the seven days in a block's week, given its zero-based index in ``week_col``."""
    return F.expr(f"shiftleft(127L, 7 * {quoted(week_col)})")


def earliest_day(block_col: str, mask_col: str) -> Column:
    """Return the earliest date in the mask, or null if the mask is empty."""
    mask = quoted(mask_col)
    return F.expr(
        f"CASE WHEN {mask} <> 0 THEN date_add({quoted(block_col)}, bit_count(({mask} & -{mask}) - 1)) END"
    )


def count_days(mask: Column | str) -> Column:
    """Aggregate function: count the days in a group's masks. Each mask must belong to a different block."""
    return F.sum(F.bit_count(mask))
