"""Bitmask calendars that track date coverage per key across tables, shared by all time-based checks.

A calendar has one row per key and 63-day block, with one day mask per table (see ``functions.day_sets``). It is built
by a single aggregation over all the tables. Each key reduces to about six rows per year regardless of input size, so
the data after the first shuffle is small and free of skew. Null ids and null dates are treated as regular values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from demandkit.execution import checkpoint
from demandkit.functions import day_sets
from demandkit.functions.columns import get_column_types, quoted
from demandkit.functions.text_dates import cast_date_columns
from demandkit.model import INTERVAL_COLUMNS
from demandkit.operators.checks import pair_label
from demandkit.operators.frames import explode_cases, union_by_name
from demandkit.operators.intervals import select_valid_intervals
from demandkit.operators.joins import null_safe_join

BLOCK_COLUMN = "_block"
DAY_MASK_COLUMN = "_days"
MISSING = "_missing"
_COVERAGE_END_COLUMN = "_reach"


def encode_recorded_days(
    df: DataFrame, keys: Sequence[str], date_col: str = "period_dt"
) -> DataFrame:
    """Encode each row's date as calendar input. Date strings are parsed; period codes like 202403 are kept as is."""
    df = cast_date_columns(df, [date_col])
    if isinstance(get_column_types(df)[date_col.lower()], DateType):
        block = day_sets.block_index(date_col)
        day_mask = day_sets.single_day_mask(date_col)
    else:
        block = F.col(quoted(date_col))
        day_mask = F.expr("1L")
    return df.select(
        *map(quoted, keys), block.alias(BLOCK_COLUMN), day_mask.alias(DAY_MASK_COLUMN)
    )


def encode_interval_days(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode every day of each interval as calendar input. Clip open ends first, because each block becomes a row."""
    exploded = intervals.withColumn(
        BLOCK_COLUMN, F.explode(day_sets.blocks_between("first_dt", "last_dt"))
    )
    blocks = exploded.withColumn(BLOCK_COLUMN, F.date_from_unix_date(BLOCK_COLUMN))
    return blocks.select(
        *keys,
        BLOCK_COLUMN,
        day_sets.mask_between(BLOCK_COLUMN, "first_dt", "last_dt").alias(
            DAY_MASK_COLUMN
        ),
    )


def encode_coverage_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode intervals of any length as calendar input, for comparison with the dates of other tables.

    Each interval produces one row, in its first block, that stores its end date. The calendar forward-fills the
    coverage into the key's later blocks, but only those that already exist.
    """
    return intervals.withColumn(BLOCK_COLUMN, day_sets.block_index("first_dt")).select(
        *keys,
        BLOCK_COLUMN,
        day_sets.mask_between(BLOCK_COLUMN, "first_dt", "last_dt").alias(
            DAY_MASK_COLUMN
        ),
        F.col("last_dt").alias(_COVERAGE_END_COLUMN),
    )


@dataclass(frozen=True)
class Calendar:
    """Date coverage per key and block, with one day mask column for each named table."""

    frame: DataFrame
    keys: tuple[str, ...]
    tables: tuple[str, ...]

    @classmethod
    def of(
        cls,
        inputs: Mapping[str, DataFrame],
        keys: Sequence[str],
        grains: Mapping[str, Sequence[str]] | None = None,
    ) -> Calendar:
        """Build a calendar from encoded inputs.

        Inputs come from :func:`encode_recorded_days`, :func:`encode_interval_days` or
        :func:`encode_coverage_intervals`.

        If ``grains`` (named subsets of the keys) is given, the calendar is aggregated at each of them. An additional
        ``grain`` key identifies each row's grain, and keys outside that grain are null.
        """
        if (
            len(
                {
                    isinstance(get_column_types(input_df)[BLOCK_COLUMN], DateType)
                    for input_df in inputs.values()
                }
            )
            > 1
        ):
            raise ValueError(
                f"Cannot compare dates with other values in {', '.join(inputs)}"
            )
        tagged_dfs, agg_specs, fill_cols = [], [], []
        for table_index, input_df in enumerate(inputs.values()):
            tagged_dfs.append(input_df.withColumn("_table", F.lit(table_index)))
            agg_specs.append(
                (
                    F.bit_or,
                    f"if(_table = {table_index}, {DAY_MASK_COLUMN}, 0)",
                    f"{DAY_MASK_COLUMN}{table_index}",
                )
            )
            if _COVERAGE_END_COLUMN in input_df.columns:
                agg_specs.append(
                    (
                        F.max,
                        f"if(_table = {table_index}, {_COVERAGE_END_COLUMN}, NULL)",
                        f"{_COVERAGE_END_COLUMN}{table_index}",
                    )
                )
                fill_cols.append(
                    (
                        f"{DAY_MASK_COLUMN}{table_index}",
                        f"{_COVERAGE_END_COLUMN}{table_index}",
                    )
                )
        by_block = union_by_name(tagged_dfs).groupBy(*map(quoted, keys), BLOCK_COLUMN)
        df = by_block.agg(
            *[agg_func(F.expr(expr)).alias(name) for agg_func, expr, name in agg_specs]
        )
        if grains:
            cases = [
                {
                    "grain": name,
                    **{
                        key: F.col(quoted(key)) if key in grain_keys else None
                        for key in keys
                    },
                }
                for name, grain_keys in grains.items()
            ]
            exploded, keys = df.select(
                BLOCK_COLUMN, *[name for *_, name in agg_specs], explode_cases(cases)
            ), ["grain", *keys]
            by_block = exploded.groupBy(*map(quoted, keys), BLOCK_COLUMN)
            df = by_block.agg(
                *[agg_func(name).alias(name) for agg_func, _, name in agg_specs]
            )
        if fill_cols:
            preceding_window = (
                Window.partitionBy(*keys)
                .orderBy(BLOCK_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            df = df.withColumns(
                {
                    end_col: F.max(end_col).over(preceding_window)
                    for _, end_col in fill_cols
                }
            )
            filled_masks = {
                mask_col: F.col(mask_col).bitwiseOR(
                    day_sets.mask_through(BLOCK_COLUMN, end_col)
                )
                for mask_col, end_col in fill_cols
            }
            df = df.withColumns(filled_masks).drop(
                *[end_col for _, end_col in fill_cols]
            )
        return cls(df, tuple(keys), tuple(inputs))

    @classmethod
    def of_facts(
        cls,
        tables: Mapping[str, DataFrame],
        keys: Sequence[str],
        date_col: str = "period_dt",
    ) -> Calendar:
        """Build a calendar from daily fact tables with the same key and date column names."""
        return cls.of(
            {
                name: encode_recorded_days(df, keys, date_col)
                for name, df in tables.items()
            },
            keys,
        )

    def column(self, table: str) -> str:
        """Return the name of the day mask column for ``table``."""
        return f"{DAY_MASK_COLUMN}{self.tables.index(table)}"

    def missing(self, table: str, other: str) -> Column:
        """Return a mask of the days present in ``table`` but missing from ``other``."""
        return F.expr(f"{self.column(table)} & ~{self.column(other)}")

    def checkpointed(self) -> Calendar:
        """Return a checkpointed copy that can be reused without recomputation."""
        return replace(self, frame=checkpoint(self.frame))

    def regrouped(self, keys: Sequence[str]) -> Calendar:
        """Roll up the calendar to a coarser set of keys."""
        if set(keys) == set(self.keys):
            return self
        mask_aggs = [
            F.bit_or(self.column(table)).alias(self.column(table))
            for table in self.tables
        ]
        return Calendar(
            self.frame.groupBy(*map(quoted, keys), BLOCK_COLUMN).agg(*mask_aggs),
            tuple(keys),
            self.tables,
        )

    def compare(self, pairs: Iterable[tuple[str, str]]) -> DataFrame:
        """Compare date coverage per ordered table pair (``input_table``), key and block.

        ``DAY_MASK_COLUMN`` holds the first table's days, and ``MISSING`` holds those absent from the second table.
        """
        cases = [
            {
                "input_table": pair_label(*pair),
                DAY_MASK_COLUMN: F.col(self.column(pair[0])),
                MISSING: self.missing(*pair),
            }
            for pair in pairs
        ]
        return self.frame.select(
            *map(quoted, self.keys), BLOCK_COLUMN, explode_cases(cases)
        ).filter(f"{DAY_MASK_COLUMN} <> 0")


def build_coverage_calendar(
    tables: Mapping[str, DataFrame], daily_tables: Iterable[str], keys: Sequence[str]
) -> Calendar:
    """Build a calendar of the given daily tables and the listing and price intervals in a single shuffle."""
    daily_inputs = {
        name: encode_recorded_days(tables[name], keys) for name in daily_tables
    }
    interval_inputs = {
        name: encode_coverage_intervals(
            select_valid_intervals(tables[name], keys, start_col, end_col), keys
        )
        for name, (start_col, end_col) in INTERVAL_COLUMNS.items()
    }
    return Calendar.of(daily_inputs | interval_inputs, keys)


def uncovered_days(
    blocks: DataFrame, disjoint_intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the blocks with days not covered by any interval for their key.

    The uncovered days are stored in the ``MISSING`` mask, which replaces ``DAY_MASK_COLUMN``.
    """
    overlaps_block = F.expr(
        f"last_dt >= {BLOCK_COLUMN} AND datediff(first_dt, {BLOCK_COLUMN}) < {day_sets.BLOCK_DAYS}"
    )
    uncovered_mask = day_sets.subtract_days(
        F.col(DAY_MASK_COLUMN),
        day_sets.mask_between(BLOCK_COLUMN, "first_dt", "last_dt"),
    )
    by_block = null_safe_join(
        blocks, disjoint_intervals, keys, "left", overlaps_block
    ).groupBy(*blocks.drop(DAY_MASK_COLUMN).columns)
    return by_block.agg(F.bit_and(uncovered_mask).alias(MISSING)).filter(
        f"{MISSING} <> 0"
    )


def explode_days(
    blocks: DataFrame, mask_col: str, into: str = "period_dt"
) -> DataFrame:
    """Explode ``mask_col`` to one row per day, storing the date in the column named by ``into``."""
    non_empty_blocks = blocks.filter(f"{mask_col} <> 0")
    if not isinstance(get_column_types(blocks)[BLOCK_COLUMN], DateType):
        return non_empty_blocks.withColumn(into, F.col(BLOCK_COLUMN))
    positions = non_empty_blocks.withColumn(
        "_position", F.expr(f"explode(sequence(0, {day_sets.BLOCK_DAYS - 1}))")
    )
    return positions.filter(f"getbit({mask_col}, _position) = 1").withColumn(
        into, F.date_add(BLOCK_COLUMN, "_position")
    )


def find_consecutive_day_ranges(
    blocks: DataFrame, keys: Sequence[str], mask_col: str
) -> DataFrame:
    """Return the maximal ranges of consecutive days for each key, as ``first_dt`` and ``last_dt``.

    Only range boundaries are decoded from the masks. The null block has no dates and is ignored.
    """
    block_size = day_sets.BLOCK_DAYS
    block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    adjacent_masks = {
        "_before": F.when(
            F.datediff(BLOCK_COLUMN, F.lag(BLOCK_COLUMN).over(block_window))
            == block_size,
            F.lag(mask_col).over(block_window),
        ),
        "_after": F.when(
            F.datediff(F.lead(BLOCK_COLUMN).over(block_window), BLOCK_COLUMN)
            == block_size,
            F.lead(mask_col).over(block_window),
        ),
    }
    has_previous_day = (
        f"shiftleft({mask_col}, 1) | shiftright(coalesce(_before, 0), {block_size - 1})"
    )
    has_next_day = f"shiftright({mask_col}, 1) | shiftleft(coalesce(_after, 0) & 1, {block_size - 1})"
    boundary_masks = (
        blocks.filter(f"{mask_col} <> 0 AND {BLOCK_COLUMN} IS NOT NULL")
        .withColumns(adjacent_masks)
        .selectExpr(
            *keys,
            BLOCK_COLUMN,
            f"{mask_col} & ~({has_previous_day}) AS _firsts",
            f"{mask_col} & ~({has_next_day}) AS _lasts",
        )
    )
    boundaries = explode_days(
        boundary_masks.withColumn("_edges", F.expr("_firsts | _lasts")),
        "_edges",
        into="first_dt",
    )
    next_boundary = F.lead("first_dt").over(
        Window.partitionBy(*keys).orderBy("first_dt")
    )
    last_day = F.when(
        F.expr("getbit(_lasts, _position) = 1"), F.col("first_dt")
    ).otherwise(next_boundary)
    ranges = boundaries.withColumn("last_dt", last_day).filter(
        "getbit(_firsts, _position) = 1"
    )
    return ranges.select(*keys, "first_dt", "last_dt")
