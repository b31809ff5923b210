"""Schema inference and lossless export for CSV files with a header row."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from enum import IntFlag, auto

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.functions.columns import quoted

# RFC 4180 escapes a quote inside a quoted field by doubling it; Spark's writer uses a backslash by default.
ESCAPES = ('"', "\\")

# Null markers that spreadsheets, databases and DataFrame libraries write for missing numbers.
MISSING_MARKERS = (
    "#N/A",
    "<NA>",
    "N/A",
    "n/a",
    "NA",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)

# RFC 4180 quoting, preserving leading and trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_DIALECT = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_QUOTED_CONTENT_PATTERNS = {'"': r'(?:[^"]++|"")*+', "\\": r'(?:[^"\\]++|\\[\\"]?+)*+'}
_NUMBER_PATTERN = " *+[+-]?+(?:(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+|Infinity|inf) *+"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Rows sampled to pick candidate types. Sampling is only an optimization; the final types depend on all rows.
_INFERENCE_SAMPLE_ROWS = 1000
# Metadata key that stores a string column's value kinds once they have been validated against all lines.
_VALUE_KINDS_METADATA_KEY = "csv_content"

# Matches a field whose boundaries are the same for every escape character in ``ESCAPES``.
_SIMPLE_FIELD_PATTERN = r'"[^"\\\r]*+"|[^",\r]*+'
# Patterns for numbers that are guaranteed to fit each type.
_NUMERIC_TYPE_PATTERNS = {
    "int": "-?+[0-9]{1,9}+",
    "bigint": "-?+[0-9]{1,18}+",
    "decimal(38, 0)": "-?+[0-9]{1,38}+",
    "double": "-?+[0-9]++[.]?+[0-9]*+(?:[eE][+-]?+[0-9]++)?+",
}

_ID_NAME_PATTERN = re.compile(r"(^|_)id\d*$")
_FLAG_NAME_PATTERN = re.compile(r"_flg$")
_MEASURE_NAME_PATTERN = re.compile(
    r"(^|_)(qty|amount|price|cost|share|forecast_value)$"
)


class MalformedCsvError(ValueError):
    """Raised when a CSV table has unclosed or misplaced quotes that would merge or drop rows on read."""


class _ValueKinds(IntFlag):
    """Bit flags for the kinds of values found in a column."""

    MISSING = auto()
    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    DATE = auto()
    TEXT = auto()


def write_export(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as CSV to a new folder. Every file includes the header, even if there are no rows."""
    frame.write.options(**_EXPORT_DIALECT, emptyValue="").csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_export`. The round trip is lossless, except that empty strings become null."""
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_raw_csv(
    spark: SparkSession, path: str, escapes: Sequence[str] = ESCAPES
) -> DataFrame:
    """Read a CSV file or folder as string columns with lowercase names. Empty fields become null.

    Line endings may be LF or CRLF, and headers may differ between files only in case. Quoting is validated on every
    line first, and the table is read with the first character in ``escapes`` for which all files are well-formed. If
    there is none, :class:`MalformedCsvError` is raised with the table path. A row with too few or too many fields
    fails the read. Only files with line breaks inside fields are read in non-splittable ``multiLine`` mode.

    The same scan checks every line against the types inferred from a sample of the first rows. If no line could change
    those types, the value kinds are cached in the column metadata for :func:`with_inferred_types`.
    """
    file_path = F.col("_metadata.file_path")
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines = spark.read.text(path, lineSep="\n")
    for escape in escapes:
        unvalidated_df = spark.read.options(
            **_DIALECT | {"escape": escape}, enforceSchema=False
        ).csv(path)
        suspect_files, kinds_by_column = _validate_lines(
            lines, _lowercase_column_names(unvalidated_df), escape
        )
        if not suspect_files:
            return _with_value_kinds_metadata(
                _read(spark, path, F.lit(True), unvalidated_df.schema, escape=escape),
                kinds_by_column,
            )
        quoted_lines = lines.filter(
            file_path.isin(suspect_files) & F.col("value").contains('"')
        )
        indexed_lines = quoted_lines.select(
            "value", file_path.alias("file"), line_position.alias("place")
        )
        quoting_results = _verify_quoting(indexed_lines, escape).collect()
        if all(result.sound for result in quoting_results):
            raw_df = _read(
                spark,
                path,
                ~file_path.isin(suspect_files),
                unvalidated_df.schema,
                escape=escape,
            )
            for crlf in {result.crlf for result in quoting_results}:
                file_filter = file_path.isin(
                    [result.file for result in quoting_results if result.crlf == crlf]
                )
                line_sep_options = {} if crlf else {"lineSep": "\n"}
                raw_df = raw_df.union(
                    _read(
                        spark,
                        path,
                        file_filter,
                        escape=escape,
                        multiLine=True,
                        **line_sep_options,
                    )
                )
            return raw_df
    raise MalformedCsvError(f"Table {path} has a quote that is unclosed or misplaced")


def with_inferred_types(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    blank: str = "string",
    path: str | None = None,
) -> DataFrame:
    """Cast each string column not in ``keep`` to the narrowest type that fits all its values, regardless of row order.

    ``MISSING_MARKERS`` become null in numeric and ISO date columns, and are preserved in string columns. When the
    values fit several types, the column name breaks the tie: IDs are ``bigint`` even if small and measures are
    ``double`` even if integral, so the schema stays stable when a table is empty. ``blank`` is the fallback type for
    columns whose type cannot be inferred from either values or name.

    Pass ``path`` only if ``raw_df`` is the full table that :func:`read_raw_csv` returned for that path. The cached
    value kinds are then reused, and only columns without them are parsed and scanned.
    """
    names = [name for name in raw_df.columns if name not in keep]
    cached_kinds = {
        field.name: field.metadata[_VALUE_KINDS_METADATA_KEY]
        for field in raw_df.schema
        if _VALUE_KINDS_METADATA_KEY in field.metadata
    }
    kinds_by_column = {
        name: _ValueKinds(cached_kinds[name])
        for name in names
        if path and name in cached_kinds
    }
    kinds_by_column |= _infer_value_kinds(
        raw_df, [name for name in names if name not in kinds_by_column]
    )
    column_types = {
        name: _infer_column_type(name, kinds) or blank
        for name, kinds in kinds_by_column.items()
    }

    def cast_column(name: str) -> Column:
        value = F.col(quoted(name))
        data_type = column_types.get(name, "string")
        if data_type == "string":
            # The cast drops the value kinds metadata from the output schema.
            return value.cast(data_type).alias(name) if name in cached_kinds else value
        # With more than ten values, Spark optimizes ``isin`` into a set lookup instead of comparing each value.
        return (
            F.when(~value.isin("", *MISSING_MARKERS), value).cast(data_type).alias(name)
        )

    return raw_df.select(*map(cast_column, raw_df.columns))


def _infer_value_kinds(
    raw_df: DataFrame, names: Sequence[str]
) -> dict[str, _ValueKinds]:
    bitmasks = raw_df.agg(*map(_content_of, names)).first() if names else []
    return {name: _ValueKinds(bitmask or 0) for name, bitmask in zip(names, bitmasks)}


def _with_value_kinds_metadata(
    raw_df: DataFrame, kinds_by_column: Mapping[str, _ValueKinds]
) -> DataFrame:
    if not kinds_by_column:
        return raw_df
    column_metadata = {
        name: {_VALUE_KINDS_METADATA_KEY: int(kinds)}
        for name, kinds in kinds_by_column.items()
    }
    return raw_df.select(
        *[
            F.col(quoted(name)).alias(name, metadata=column_metadata.get(name))
            for name in raw_df.columns
        ]
    )


def _sample_value_kinds(unvalidated_df: DataFrame) -> dict[str, _ValueKinds]:
    """Infer value kinds from the first rows, excluding date columns, which a regex alone cannot validate."""
    try:
        kinds_by_column = _infer_value_kinds(
            unvalidated_df.limit(_INFERENCE_SAMPLE_ROWS), unvalidated_df.columns
        )
    except (PySparkException, Py4JJavaError):
        # Malformed quoting may be the cause and is reported first. Any other error resurfaces on the full read.
        return {}

    def is_date_column(name: str) -> bool:
        data_type = _infer_column_type(name, kinds_by_column[name])
        return (
            data_type != "string"
            if name.endswith(("_dt", "_dttm"))
            else data_type == "date"
        )

    return {
        name: kinds
        for name, kinds in kinds_by_column.items()
        if not is_date_column(name)
    }


def _validate_lines(
    lines: DataFrame, unvalidated_df: DataFrame, escape: str
) -> tuple[list[str], dict[str, _ValueKinds]]:
    """Scan the lines once and return the files with multiline or misquoted rows, and the validated value kinds.

    The sampled value kinds are returned only if each file has exactly one header and every other line is a complete
    row that is compatible with the sampled types.
    """
    names = unvalidated_df.columns
    kinds_by_column = _sample_value_kinds(unvalidated_df)
    line = F.col("value")
    header_pattern = (
        "(?i:"
        + ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, names))
        + r")\r?\z"
    )
    field_patterns = [
        (
            _compatible_field_pattern(name, kinds_by_column[name])
            if name in kinds_by_column
            else _SIMPLE_FIELD_PATTERN
        )
        for name in names
    ]
    row_pattern = ",".join(f"(?:{pattern})" for pattern in field_patterns)
    unmatched_lines = lines.filter(
        ~line.rlike(rf"\A(?!{header_pattern}){row_pattern}\r?\z")
    )
    file_path = F.col("_metadata.file_path")
    header_file_count_expr = F.count_distinct(
        F.when(line.rlike(rf"\A{header_pattern}"), file_path)
    )
    suspect_files_expr = F.collect_set(
        F.when(line.contains('"') & ~_is_complete_row(escape), file_path)
    )
    unmatched_count, header_file_count, suspect_files = unmatched_lines.agg(
        F.count("*"), header_file_count_expr, suspect_files_expr
    ).first()
    return suspect_files, (
        kinds_by_column
        if unmatched_count == header_file_count == len(unvalidated_df.inputFiles())
        else {}
    )


def _compatible_field_pattern(name: str, kinds: _ValueKinds) -> str:
    """Return a regex for field values that cannot change the column type inferred from ``kinds``."""
    data_type = _infer_column_type(name, kinds)
    if data_type == "string":
        return _SIMPLE_FIELD_PATTERN
    # A column that is empty in the sample could still have any type.
    if data_type not in _NUMERIC_TYPE_PATTERNS:
        return ""
    # A column with only null markers defaults to ``double``, but a numeric value could change that type.
    numeric_patterns = (
        [_NUMERIC_TYPE_PATTERNS[data_type]]
        if _infer_column_type(name, kinds | _ValueKinds.INT) == data_type
        else []
    )
    return "|".join([*numeric_patterns, *MISSING_MARKERS, ""])


def _read(
    spark: SparkSession,
    path: str,
    files: Column,
    header: StructType | None = None,
    **options: bool | str,
) -> DataFrame:
    reader = spark.read.options(
        **_DIALECT | options, enforceSchema=False, mode="FAILFAST"
    )
    return _lowercase_column_names(reader.csv(path, schema=header).filter(files))


def _lowercase_column_names(frame: DataFrame) -> DataFrame:
    return frame.toDF(*[name.strip().lower() for name in frame.columns])


def _is_complete_row(escape: str) -> Column:
    """Check whether a line closes all its quoted fields. A quote inside an unquoted field, as in 12", is literal."""
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERNS[escape]}"|[^",][^,]*+|)'
    return F.col("value").rlike(
        rf"\A(?![^\r]*+\r[\s\S]){field_pattern}(?:,{field_pattern})*+\r?\z"
    )


def _verify_quoting(lines: DataFrame, escape: str) -> DataFrame:
    """Given the lines that contain quotes, report per file whether quoting is valid and whether rows end in CRLF."""
    line_without_escapes = (
        F.col("value") if escape == '"' else F.regexp_replace("value", r'\\[\\"]', "")
    )
    quote_counts_df = lines.withColumn(
        "quotes", F.regexp_count(line_without_escapes, F.lit('"'))
    )
    starts_in_field = (
        F.sum("quotes").over(Window.partitionBy("file").orderBy("place"))
        - F.col("quotes")
    ) % 2 == 1
    normalized_df = quote_counts_df.withColumn(
        "value", F.concat(F.when(starts_in_field, '"').otherwise(""), "value")
    )

    open_field_pattern = f'"{_QUOTED_CONTENT_PATTERNS[escape]}'
    leading_fields_pattern = rf'\A(?:(?:{open_field_pattern}"|[^",]*+),)*+'
    ends_row = F.col("value").rlike(
        rf'{leading_fields_pattern}(?:{open_field_pattern}"\r?|[^",]*+)\z'
    )
    ends_in_field = F.col("value").rlike(
        rf"{leading_fields_pattern}{open_field_pattern}\z"
    )
    return normalized_df.groupBy("file").agg(
        (F.bool_and(ends_row | ends_in_field) & (F.sum("quotes") % 2 == 0)).alias(
            "sound"
        ),
        F.bool_or(ends_row & F.col("value").endswith("\r")).alias("crlf"),
    )


def _content_of(name: str) -> Column:
    column = quoted(name)
    markers = ", ".join(map(repr, MISSING_MARKERS))
    return F.expr(rf"""bit_or(CASE
            WHEN {column} IS NULL THEN 0
            WHEN {column} RLIKE r'\A{_NUMBER_PATTERN}\z' THEN CASE
                WHEN contains({column}, '.') THEN {_ValueKinds.DOUBLE}
                WHEN try_cast({column} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_ValueKinds.INT}
                WHEN try_cast({column} AS bigint) IS NOT NULL THEN {_ValueKinds.BIGINT}
                WHEN {column} RLIKE r'\A *[+-]?[0-9]{{1,38}} *\z' THEN {_ValueKinds.DECIMAL}
                ELSE {_ValueKinds.DOUBLE}
            END
            WHEN {column} IN ({markers}) THEN {_ValueKinds.MISSING}
            WHEN {column} RLIKE r'\A{_ISO_DATE_PATTERN}\z' AND try_cast({column} AS date) IS NOT NULL THEN {_ValueKinds.DATE}
            ELSE {_ValueKinds.TEXT}
        END)""")


def _infer_column_type(name: str, kinds: _ValueKinds) -> str | None:
    if kinds & ~_ValueKinds.MISSING == _ValueKinds.DATE:
        return "date"
    if kinds & (_ValueKinds.TEXT | _ValueKinds.DATE):
        return "string"
    if kinds & _ValueKinds.DOUBLE or _MEASURE_NAME_PATTERN.search(name):
        return "double"
    if kinds & _ValueKinds.DECIMAL:
        return "decimal(38, 0)"
    if kinds & _ValueKinds.BIGINT or _ID_NAME_PATTERN.search(name):
        return "bigint"
    if kinds & _ValueKinds.INT or _FLAG_NAME_PATTERN.search(name):
        return "int"
    return "double" if kinds and not name.endswith(("_dt", "_dttm")) else None
