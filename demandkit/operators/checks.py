"""Data quality check definitions and the naming rules used to infer their key and date columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import permutations
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from demandkit.functions.columns import get_column_types
from demandkit.model import GRAINS, LEAF_IDS


class CheckError(ValueError):
    """Raised when a check cannot run on the given tables. ``status`` is a short reason code."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(message)
        self.status = status


def id_columns(names: Iterable[str]) -> tuple[str, ...]:
    """Return the key columns, identified by ``id`` anywhere in the name."""
    return tuple(name for name in names if "id" in name)


def product_location_columns(names: Iterable[str]) -> tuple[str, ...]:
    """Return the product and location key columns used by time checks."""
    return tuple(
        name for name in id_columns(names) if "product" in name or "location" in name
    )


def date_columns(names: Iterable[str]) -> tuple[str, ...]:
    """Return the date columns, identified by the ``_dt`` suffix."""
    return tuple(name for name in names if name.endswith("_dt"))


def shared_columns(df: DataFrame, other_df: DataFrame) -> list[str]:
    """Return the lower-case column names common to both DataFrames, in the order of the first."""
    other_types = get_column_types(other_df)
    return [name for name in get_column_types(df) if name in other_types]


def pair_label(table: str, other: str) -> str:
    """Return the label used in findings for a comparison of ``table`` against ``other``."""
    return f"{table} && {other}"


def _require_shared_columns(
    required_cols: Iterable[str], shared_cols: list[str], pair_name: str
) -> tuple[str, ...]:
    required_cols = tuple(name.lower() for name in required_cols)
    if missing_cols := [name for name in required_cols if name not in shared_cols]:
        raise CheckError(
            "missing_column",
            f"{pair_name} do not share the columns {', '.join(missing_cols)}",
        )
    return required_cols


@dataclass(frozen=True)
class RangeCheck:
    """Check for rows of ``table`` whose ``column`` is strictly below ``threshold`` (strictly above if ``upper``)."""

    table: str
    column: str
    threshold: float = 0
    upper: bool = False

    warning_type: ClassVar[str] = "val_range"

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def resolve(self, tables: Mapping[str, DataFrame]) -> RangeCheck:
        """Validate that the column exists and is numeric, then return this check."""
        if not isinstance(
            get_column_types(tables[self.table]).get(self.column.lower()), NumericType
        ):
            raise CheckError(
                "missing_column", f"{self.table} has no numeric column {self.column}"
            )
        return self


@dataclass(frozen=True)
class KeyCheck:
    """Check for keys present in ``table`` but missing from ``other``. The key defaults to all shared id columns."""

    table: str
    other: str
    keys: tuple[str, ...] | None = None

    warning_type: ClassVar[str] = "cross_consistency"

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.other)

    def resolve(self, tables: Mapping[str, DataFrame]) -> KeyCheck:
        """Validate this check against the table schemas and return a copy with its keys resolved."""
        pair_name = f"{self.table} and {self.other}"
        shared_cols = shared_columns(tables[self.table], tables[self.other])
        keys = (
            id_columns(shared_cols)
            if self.keys is None
            else _require_shared_columns(self.keys, shared_cols, pair_name)
        )
        if not keys:
            raise CheckError("no_shared_id", f"{pair_name} share no id column")
        return replace(self, keys=keys)


@dataclass(frozen=True)
class TimeCheck:
    """Check for key-date pairs in ``table`` that are missing from ``other``, and for sparse keys in ``table``.

    All missing days are reported if they exceed ``threshold`` percent of the table's days; otherwise none are. A key
    is sparse if it has at most ``max_periods`` distinct dates (default: ``threshold``). By default, the key is the
    shared product and location ids, and all shared ``_dt`` columns are compared. Sparsity uses the first date column.
    """

    table: str
    other: str
    threshold: float
    max_periods: float | None = None
    keys: tuple[str, ...] | None = None
    dates: tuple[str, ...] | None = None

    warning_type: ClassVar[str] = "time_cross_consistency"

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.other)

    def resolve(self, tables: Mapping[str, DataFrame]) -> TimeCheck:
        """Validate this check against the table schemas and return a copy with all defaults resolved."""
        pair_name = f"{self.table} and {self.other}"
        shared_cols = shared_columns(tables[self.table], tables[self.other])
        keys = (
            product_location_columns(shared_cols)
            if self.keys is None
            else _require_shared_columns(self.keys, shared_cols, pair_name)
        )
        date_cols = (
            date_columns(shared_cols)
            if self.dates is None
            else _require_shared_columns(self.dates, shared_cols, pair_name)
        )
        if not keys:
            raise CheckError(
                "no_shared_id", f"{pair_name} share no product or location id"
            )
        if not date_cols:
            raise CheckError("no_shared_date", f"{pair_name} share no date column")
        max_periods = self.threshold if self.max_periods is None else self.max_periods
        return replace(self, keys=keys, dates=date_cols, max_periods=max_periods)


@dataclass(frozen=True)
class CoverageCheck:
    """Check for days in ``table`` not covered by ``other``, at multiple grains. Date column names may differ.

    ``other_dates`` names either one date column or the inclusive start and end columns of an interval, where a null
    end means open-ended. At each grain, all missing days are reported if they exceed ``threshold`` percent of the
    table's days; otherwise none are.
    """

    table: str
    other: str
    threshold: float
    date: str = "period_dt"
    other_dates: Sequence[str] = field(default=("period_dt",), hash=False)
    grains: Mapping[str, Sequence[str]] = field(default_factory=GRAINS.copy, hash=False)

    warning_type: ClassVar[str] = TimeCheck.warning_type

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.other)

    @property
    def keys(self) -> tuple[str, ...]:
        """The distinct key columns across all grains."""
        return tuple(
            dict.fromkeys(key for keys in self.grains.values() for key in keys)
        )

    def resolve(self, tables: Mapping[str, DataFrame]) -> CoverageCheck:
        """Validate the settings and required columns, then return this check."""
        if len(self.other_dates) not in (1, 2) or not self.keys:
            raise CheckError(
                "bad_setting",
                "Coverage needs a grain, and either one date or two of the other table",
            )
        for name, date_cols in (
            (self.table, [self.date]),
            (self.other, self.other_dates),
        ):
            column_types = get_column_types(tables[name])
            if missing_cols := [
                column
                for column in (*self.keys, *date_cols)
                if column.lower() not in column_types
            ]:
                raise CheckError(
                    "missing_column",
                    f"{name} lacks the columns {', '.join(missing_cols)}",
                )
        return self


Check = RangeCheck | KeyCheck | TimeCheck | CoverageCheck

# Listed in the order that run stages are reported.
WARNING_TYPES = (RangeCheck.warning_type, KeyCheck.warning_type, TimeCheck.warning_type)


def build_key_checks(tables: Iterable[str]) -> list[KeyCheck]:
    """Build a key check for every ordered pair of distinct tables."""
    return [
        KeyCheck(table, other)
        for table, other in permutations(dict.fromkeys(tables), 2)
    ]


def build_leaf_key_checks(
    tables: Mapping[str, DataFrame], pairs: Iterable[tuple[str, str]]
) -> list[KeyCheck]:
    """Build a key check for each table pair using only its shared leaf ids. Pairs that share none are skipped."""
    shared_cols_by_pair = {
        pair: shared_columns(tables[pair[0]], tables[pair[1]]) for pair in pairs
    }
    keys_by_pair = {
        pair: tuple(leaf for leaf in LEAF_IDS if leaf in columns)
        for pair, columns in shared_cols_by_pair.items()
    }
    return [
        KeyCheck(*pair, leaf_ids) for pair, leaf_ids in keys_by_pair.items() if leaf_ids
    ]
