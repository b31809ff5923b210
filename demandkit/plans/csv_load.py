"""Load a directory of CSV exports into a typed, range-checked warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from demandkit.execution import run_concurrently
from demandkit.functions.columns import get_column_types, literal_at, quoted
from demandkit.functions.text_dates import parse_any_date, parse_stamp
from demandkit.operators.findings import evaluate_checks
from demandkit.operators.frames import small_table, union_by_name
from demandkit.plans.audit import REQUIRED_TABLE_SOURCES, build_range_checks
from demandkit.plans.loading import ensure_tables
from demandkit.plans.quality_run import OUTPUT_TABLE
from demandkit.sources.csv_files import with_inferred_types
from demandkit.sources.schemas import REQUIRED_TABLES
from demandkit.sources.warehouse import Warehouse

_PARSERS = {"_dt": parse_any_date, "_dttm": parse_stamp}
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count", "_negatives", "_length")


def load_csv_folder(source: Warehouse, store: Warehouse) -> DataFrame:
    """Load each CSV table in ``source`` into ``store`` as a typed table and return a :func:`describe_columns` profile.

    Columns ending in ``_dt`` and ``_dttm`` are parsed as dates and timestamps, with null for unparseable values; other
    types are inferred from all rows. All tables are fully read before any is replaced, so a malformed table leaves the
    store unchanged. Required tables that are still missing, under both their required and source names, are created
    empty, and the audit's range findings are published as ``data_quality_output``.
    """
    spark, names = source.spark, list(source)
    typed_dfs = run_concurrently(
        spark, lambda name: _read_typed_table(source, name), names
    )
    stored_tables = store.publish(
        {name: df for name, df in zip(names, typed_dfs) if df is not None}
    )

    def is_supplied(required: str) -> bool:
        return (
            REQUIRED_TABLE_SOURCES.get(required, required.removeprefix("in_")) in store
        )

    ensure_tables(
        store,
        {
            name: schema
            for name, schema in REQUIRED_TABLES.items()
            if not is_supplied(name)
        },
    )
    store.publish(
        {
            OUTPUT_TABLE: evaluate_checks(
                spark, stored_tables, build_range_checks(stored_tables)
            ).findings()
        }
    )
    return describe_columns(store, stored_tables)


def describe_columns(store: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: its ``kind``, its row, null and distinct counts, and its negative count or total text length.

    Integers, dates and timestamps are converted to ``bigint`` for counting; other values keep their type. Columns of the
    same resulting type share one scan and one count by value, where partial aggregation reduces frequent values before
    the shuffle. Each column is read once.
    """
    columns: list[tuple[str, str, DataType]] = []
    values_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for table, df in tables.items():
        stored_types = get_column_types(df)
        normalized_df = df.selectExpr(
            *[
                _distinct_value_sql(name, data_type)
                for name, data_type in stored_types.items()
            ]
        )
        normalized_types = get_column_types(normalized_df)
        for data_type in dict.fromkeys(normalized_types.values()):
            names = [
                name for name in normalized_types if normalized_types[name] == data_type
            ]
            unpivoted_df = normalized_df.select(
                F.posexplode(F.array(*map(quoted, names)))
            )
            values_by_type[data_type].append(
                unpivoted_df.selectExpr(
                    f"pos + {len(columns)} AS _column", "col AS _value"
                )
            )
            columns += [(table, name, stored_types[name]) for name in names]

    # Seed each column with zero counts so that columns of empty tables also appear in the profile.
    column_ids = small_table(store.spark, zip(range(len(columns))), "_column int")
    zero_counts = column_ids.withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(0)))
    kind = literal_at(
        "_column", [_type_category(data_type) for *_, data_type in columns]
    ).cast("string")
    return (
        union_by_name(
            [
                zero_counts,
                *[
                    _counts_by_value(union_by_name(dfs), _type_category(data_type))
                    for data_type, dfs in values_by_type.items()
                ],
            ]
        )
        .groupBy("_column")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .select(
            literal_at("_column", [table for table, *_ in columns])
            .cast("string")
            .alias("input_table"),
            literal_at("_column", [name for _, name, _ in columns])
            .cast("string")
            .alias("input_column"),
            kind.alias("kind"),
            "row_count",
            "null_count",
            "distinct_count",
            F.when(kind == "number", F.col("_negatives")).alias("negative_count"),
            F.when(kind == "text", F.col("_length")).alias("text_length"),
        )
    )


def _distinct_value_sql(name: str, data_type: DataType) -> str:
    """Return SQL that converts a column to ``bigint`` if that is lossless, or otherwise selects it unchanged."""
    column = quoted(name)
    match data_type:
        case IntegralType():
            return f"bigint({column}) AS {column}"
        case DateType():
            return f"bigint(unix_date({column})) AS {column}"
        case TimestampNTZType():
            # A cast would use the session time zone and merge an hour skipped by DST with the next one.
            return f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND AS {column}"
    return column


def _counts_by_value(values_df: DataFrame, kind: str) -> DataFrame:
    """Compute each distinct ``_value``'s contribution to the counts for its ``_column``."""
    extra_metrics = {
        "number": ["if(_value < 0, count, 0) AS _negatives"],
        "text": ["length(_value) * count AS _length"],
    }
    return (
        values_df.groupBy("_column", "_value")
        .count()
        .selectExpr(
            "_column",
            "count AS row_count",
            "if(_value IS NULL, count, 0) AS null_count",
            "if(_value IS NULL, 0, 1) AS distinct_count",
            *extra_metrics.get(kind, []),
        )
    )


def _read_typed_table(source: Warehouse, table: str) -> DataFrame | None:
    raw_df = source.csv_fields(table)
    if raw_df is None or not raw_df.columns:
        return None
    datetime_columns = {
        name: parse(F.col(quoted(name)))
        for name in raw_df.columns
        for suffix, parse in _PARSERS.items()
        if name.endswith(suffix)
    }
    typed_df = with_inferred_types(
        raw_df, keep=list(datetime_columns), blank="double", path=source.csv_path(table)
    )
    return typed_df.withColumns(datetime_columns)


def _type_category(data_type: DataType) -> str:
    kinds = {NumericType: "number", StringType: "text", DateType: "date"}
    return next(
        (kind for base_type, kind in kinds.items() if isinstance(data_type, base_type)),
        "timestamp",
    )
