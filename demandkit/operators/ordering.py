"""Global sorting and row numbering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.execution import checkpoint, get_shuffle_partitions
from demandkit.functions.columns import quoted
from demandkit.operators.frames import small_table

# ``monotonically_increasing_id`` stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in columns]


def take_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered in ``place``. Each partition emits at most ``n`` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based row number as ``place`` without moving all rows to a single partition.

    Rows are range partitioned, sorted and numbered within each partition, then offset by the preceding partitions' row
    counts. Ties are broken by source partition ID, so large groups of duplicates are spread across many partitions.
    Checkpointing fixes the partitioning so that row numbers are stable across task retries.
    """
    # Set the partition count explicitly. Duplicates compress so well that AQE would otherwise coalesce their partitions.
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
    numbered = checkpoint(
        partitioned.withColumn("_row", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_row", _POSITION_BITS))

    # This collects only one row per partition, regardless of data size.
    partition_sizes = sorted(numbered.groupBy("_range").count().collect())
    offsets = zip(
        (row["_range"] for row in partition_sizes),
        accumulate((row["count"] for row in partition_sizes), initial=1),
    )
    offsets_df = F.broadcast(
        small_table(df.sparkSession, offsets, "_range bigint, _start bigint")
    )

    row_number = F.col("_start") + F.col("_row").bitwiseAND(2**_POSITION_BITS - 1)
    return numbered.join(offsets_df, "_range").select(
        row_number.alias("place"), *map(quoted, df.columns)
    )
