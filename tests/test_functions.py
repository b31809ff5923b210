"""Tests for column expressions, compared with plain Python reference results."""

import calendar
import datetime as dt
import random
import sys

import pytest
from pyspark.sql import functions as F

from demandkit.functions.columns import hash_columns
from demandkit.functions.periods import (
    period_end,
    period_start,
    periods_between,
    time_level,
)
from demandkit.functions.text_dates import parse_date, parse_stamp
from demandkit.functions.wording import severity, format_two_decimals


def expected_period_bounds(day: dt.date, level: str) -> tuple[dt.date, dt.date]:
    if level.startswith("D"):
        return day, day
    if level.startswith("M"):
        return day.replace(day=1), day.replace(
            day=calendar.monthrange(day.year, day.month)[1]
        )
    while day.isoweekday() % 7 != (int(level.partition(".")[2] or 1) - 1) % 7:
        day -= dt.timedelta(1)
    return day, day + dt.timedelta(6)


def test_period_bounds_across_leap_days_year_ends_and_epoch(table):
    levels = [
        "D",
        "DAY",
        "M",
        "MONTH",
        "W",
        "WEEK",
        "WEEK.2",
        "W.0",
        "W.9",
        *[f"W.{n}" for n in range(1, 8)],
    ]
    days = [
        start + dt.timedelta(n)
        for start in (dt.date(1969, 12, 20), dt.date(2023, 12, 20))
        for n in range(80)
    ]
    columns = [
        F.struct(period_start("day", level), period_end("day", level))
        for level in levels
    ]
    for day, *actual in table("day date", *zip(days)).select("day", *columns).collect():
        assert list(map(tuple, actual)) == [
            expected_period_bounds(day, level) for level in levels
        ]


def test_periods_between_is_negative_for_reversed_dates(table):
    df = table("first date, last date", (dt.date(2024, 4, 1), dt.date(2024, 3, 31)))
    period_diffs = [
        periods_between("first", "last", level) for level in ("D", "W.1", "W.2", "M")
    ]
    assert df.select(*period_diffs).first() == (-1, 0, -1, -1)


@pytest.mark.parametrize(
    "code", ["", "Q", "w", "W.", "W.x", "W.2.1", "WEEKLY", "M.1", " D"]
)
def test_time_level_rejects_unknown_codes(code):
    with pytest.raises(ValueError, match="Unknown time level"):
        time_level(code)


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION"])
def test_parse_date_handles_valid_and_invalid_strings(table, configure, policy):
    configure({"spark.sql.legacy.timeParserPolicy": policy})
    # The invalid strings are synthetic test data.
    expected = {
        "7-Mar-24": dt.date(2024, 3, 7),
        " 29-FEB-00 ": dt.date(2000, 2, 29),
        "01-dec-99": dt.date(2099, 12, 1),
    }
    invalid_dates = [
        "29-Feb-23",
        "7-Mar-2024",
        "007-Mar-24",
        "7-Mrz-24",
        "\t7-Mar-24",
        "7-Mar-24\n",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert (
        dict(
            table("text string", *zip(expected))
            .select("text", parse_date("text"))
            .collect()
        )
        == expected
    )


def test_parse_stamp_preserves_time_in_session_dst_gap(table, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # The invalid strings are synthetic test data.
    expected = {
        "10MAR2024:02:15:09": "2024-03-10 02:15:09",
        " 01jan1960:00:00:01": "1960-01-01 00:00:01",
        "31DEC5999:23:59:59": "5999-12-31 23:59:59",
        **dict.fromkeys(
            ["10MAR2024:24:00:00", "10MAR2024:02:15:60", "31APR2024:00:00:00"]
        ),
        **dict.fromkeys(["01JAN0000:00:00:00", "10MAR2024"]),
    }
    parsed_df = table("text string", *zip(expected)).select(
        "text", parse_stamp("text").cast("string")
    )
    assert dict(parsed_df.collect()) == expected


def test_format_two_decimals_matches_python_formatting(table):
    rng = random.Random(1)
    values = [
        -2.675,
        1e15 + 0.125,
        -1e13 - 0.998046875,
        1e23,
        2.0**62,
        3.4028234663852886e38,
        -sys.float_info.max,
    ]
    values += [number / 1000 for number in range(-3000, 3000, 5)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-5, 36) for _ in range(2000)]
    values += [rng.uniform(-1, 1) * 10.0**exponent for exponent in range(36, 309)]
    for value, text in (
        table("value double", *zip(values))
        .select("value", format_two_decimals("value"))
        .collect()
    ):
        assert text == f"{value:.2f}"


def test_severity_boundaries(table):
    expected = {
        0: None,
        1: "LOW",
        10: "LOW",
        11: "MEDIUM",
        100: "MEDIUM",
        101: "HIGH",
        1000: "HIGH",
        1001: "CRITICAL",
    }
    severity_df = table("issues bigint", *zip(expected)).select(
        "issues", severity(F.col("issues"))
    )
    assert dict(severity_df.collect()) == expected


def test_hash_columns_distinguishes_null_positions(table):
    df = table("a bigint, b bigint", (None, 5), (5, None), (5, 5), (None, None))
    assert len(set(df.select(hash_columns(["a", "b"])).collect())) == 4
