"""Run Arrow batch functions inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from demandkit.execution import new_checkpoint_path
from demandkit.llm.arrays import list_sizes, runs
from demandkit.sources.files import Folder

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields plain lists of columns in ``schema`` order."""
    _distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(
                    [
                        _to_arrow_array(*pair)
                        for pair in zip(columns, arrow_schema.types)
                    ],
                    schema=arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows that hold about ``size`` bytes or list items in the ``slice_by`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_by, size)), schema
    )


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    size: int = SLICE_BYTES,
    keep_source: bool = True,
) -> DataFrame:
    """Add the columns that ``func`` computes per row from ``source_col``, replacing any columns of the same name."""
    added_schema = StructType.fromDDL(added_ddl)
    input_names = [name.lower() for name in df.columns]
    dropped_names = (
        added_schema.names if keep_source else [*added_schema.names, source_col.lower()]
    )
    passthrough_idx = [
        i for i, name in enumerate(input_names) if name not in dropped_names
    ]
    fields = [df.schema[i] for i in passthrough_idx] + added_schema.fields
    source_alias = f"c{input_names.index(source_col.lower())}"

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [*(batch.column(i) for i in passthrough_idx), *func(batch[source_alias])]

    # Use positional aliases inside the task so that the original column names cannot affect it.
    aliased_df = df.toDF(*[f"c{i}" for i in range(len(input_names))])
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    return map_slices(aliased_df, append_columns, schema, source_alias, size).toDF(
        *[field.name for field in fields]
    )


def slice_batches(
    batches: Batches, slice_by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes or list items in ``slice_by`` (its first field, for a struct)."""
    for batch in batches:
        column = (
            batch[slice_by].field(0)
            if pa.types.is_struct(batch[slice_by].type)
            else batch[slice_by]
        )
        sizes = (
            list_sizes(column)
            if pa.types.is_nested(column.type)
            else pc.binary_length(column).fill_null(0)
        )
        for start, count in zip(
            *runs(np.cumsum(np.asarray(sizes), dtype=np.int64) // size)
        ):
            yield batch.slice(start, count)


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no key spans two batches. The input must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, new_checkpoint_path(spark, "code"))
        folder.create_file(f"{package_dir.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child(f"{package_dir.name}.zip"))
    _contexts_with_package.add(spark.sparkContext)
