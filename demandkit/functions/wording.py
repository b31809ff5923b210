"""Number formatting and severity levels for findings and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandkit.functions.columns import quoted

# Each severity applies when the finding count exceeds its threshold. Zero findings give a null severity.
SEVERITY_THRESHOLDS = (("CRITICAL", 1000), ("HIGH", 100), ("MEDIUM", 10), ("LOW", 0))

# The integer part of any finite double has at most 37 digits in base 2**28, and at most 35 in base 10**9.
_BINARY_BASE, _BINARY_DIGITS = 2**28, 37
_DECIMAL_BASE, _DECIMAL_DIGITS = 10**9, 35


def severity(finding_count: Column) -> Column:
    """Return the severity level for a finding count."""
    return F.coalesce(
        *[
            F.when(finding_count > threshold, level)
            for level, threshold in SEVERITY_THRESHOLDS
        ]
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part / total * 100``, or null if ``total`` is 0. All percentage thresholds use this operation order."""
    return F.try_divide(part, total) * 100


def format_two_decimals(name: str) -> Column:
    """Format a numeric column with two decimals and no separators, rounding its exact binary value half to even.

    ``format_number`` uses the shortest decimal representation of a double, which loses digits for large values. Those
    values are formatted with exact arithmetic instead.
    """
    value = f"double({quoted(name)})"
    return F.expr(f"""CASE
            WHEN abs({value}) < 1e13 OR abs({value}) >= double('infinity') THEN format_number({value}, '0.00')
            WHEN abs({value}) < 1e18 THEN string(bigint({value}) + int(rint({value} % 1 * 100)) * 0.01)
            ELSE concat(if({value} < 0, '-', ''), {_exact_digits_sql(f"abs({value})")}, '.00')
        END""")


def _exact_digits_sql(value_sql: str) -> str:
    """Build SQL for the decimal digits of a positive integer-valued double, using Horner's rule on big integers."""
    digit = f"bigint({value_sql} / pow({_BINARY_BASE}, place) % {_BINARY_BASE})"
    binary = f"transform(sequence({_BINARY_DIGITS - 1}, 0), place -> {digit})"
    total = f"(part * {_BINARY_BASE} + done.carry)"
    shifted = f"""aggregate(
        parts,
        named_struct('parts', CAST(array() AS array<bigint>), 'carry', digit),
        (done, part) -> named_struct(
            'parts', concat(done.parts, array({total} % {_DECIMAL_BASE})), 'carry', {total} DIV {_DECIMAL_BASE}
        )
    ).parts"""
    decimal = f"aggregate({binary}, array_repeat(0L, {_DECIMAL_DIGITS}), (parts, digit) -> {shifted})"
    return f"trim(LEADING '0' FROM array_join(transform(reverse({decimal}), part -> lpad(string(part), 9, '0')), ''))"
