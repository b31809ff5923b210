"""Dates and timestamps as source systems export them: ``7-Mar-24`` and ``07MAR2024:02:15:09``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from demandkit.functions.columns import get_column_types, quoted
from demandkit.model import OPEN_END_YEAR

DATE_FORMAT = "d-MMM-yy"
TIMESTAMP_FORMAT = "ddMMMyyyy:HH:mm:ss"

# Validate strings with a regex first, so lenient parser settings have no effect and slow parse failures are avoided.
_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:.]+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{2}[A-Za-z]{3}(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_date(text: Column | str) -> Column:
    """Parse a string like ``7-Mar-24`` as a date in 2000-2099, or return null. Ignores case and surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DATE_PATTERN), F.try_to_date(trimmed, DATE_FORMAT))


def parse_any_date(text: Column | str) -> Column:
    """Like :func:`parse_date`, but also accept ``2024-03-07``, which exports need for years outside 2000-2099."""
    trimmed = F.trim(text)
    return F.coalesce(
        parse_date(text),
        F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date")),
    )


def parse_stamp(text: Column | str) -> Column:
    """The zoneless timestamp that text like ``07MAR2024:02:15:09`` names, or null.

    The text is read as UTC and turned back into UTC wall time, so an hour that the session's zone skips survives.
    """
    trimmed = F.trim(text)
    instant = F.try_to_timestamp(
        F.concat(trimmed, F.lit("Z")), F.lit(TIMESTAMP_FORMAT + "X")
    )
    wall_time = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * F.unix_seconds(instant)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), wall_time)


def is_unparseable(text: Column | str, parsed: Column) -> Column:
    """Return true where a string failed to parse. Null, empty and all-space strings count as missing, not invalid."""
    return F.coalesce(F.trim(text) != "", F.lit(False)) & parsed.isNull()


def null_if_open_ended(column: Column) -> Column:
    """Replace the far-future sentinel for an open-ended interval with null."""
    return F.when(F.year(column) != OPEN_END_YEAR, column)


def as_date(column: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp or date string column to a date."""
    return (
        parse_date(column) if isinstance(data_type, StringType) else column.cast("date")
    )


def cast_date_columns(
    df: DataFrame, date_cols: Iterable[str], timestamp_cols: Iterable[str] = ()
) -> DataFrame:
    """Cast string or timestamp ``date_cols`` to dates, and string ``timestamp_cols`` to timestamps.

    Strings may be in the export format or ISO format. Blank strings become null. Any other string fails the job on
    evaluation, reporting the column and value, because a silent null could cause false or missed findings.
    """
    column_types, casts = get_column_types(df), {}
    for name, is_date in (
        dict.fromkeys(date_cols, True) | dict.fromkeys(timestamp_cols, False)
    ).items():
        value = F.col(quoted(name))
        data_type = column_types.get(name.lower())
        if isinstance(data_type, StringType):
            iso_timestamp = F.when(
                F.trim(value).rlike(_ISO_TIMESTAMP_PATTERN),
                value.try_cast("timestamp_ntz"),
            )
            timestamp = F.coalesce(parse_stamp(value), iso_timestamp)
            candidates = (
                [parse_any_date(value), timestamp.cast("date")]
                if is_date
                else [timestamp]
            )
            parse_error = F.raise_error(
                F.concat(F.lit(f"Unreadable date in {name}: "), value)
            )
            casts[name] = F.coalesce(
                *candidates, F.when(F.trim(value) != "", parse_error)
            )
        elif is_date and isinstance(data_type, (TimestampType, TimestampNTZType)):
            casts[name] = value.cast("date")
    return df.withColumns(casts).toDF(*df.columns) if casts else df
