"""Jobs that turn raw sales batches into deduplicated, validated tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.columns import any_null, require_columns
from demandkit.model import LEAF_IDS, SALES_TIE_BREAKERS, Dimension
from demandkit.operators.corrections import is_deletion, get_latest_versions
from demandkit.operators.frames import union_by_name
from demandkit.operators.screening import SALES_FLAGS, flag_invalid_sales
from demandkit.sources.versions import PartitionedTable, VersionedTable

SALES_KEY = (*LEAF_IDS, "period_dt")
_REJECTED_PREFIX = "rejected-"


def _month_key(column: str) -> Column:
    """Return the month as a yyyyMM integer such as 202403, or 0 for null."""
    return F.expr(f"coalesce(year({column}) * 100 + month({column}), 0)")


def _collect_distinct_values(df: DataFrame, month_col: Column) -> list:
    """Collect the sorted distinct values of a low-cardinality, month-level column to the driver."""
    return sorted(value for (value,) in df.select(month_col).distinct().collect())


def filter_by_load_months(history: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return rows loaded from the first through the last of ``months``, using a range filter to allow file skipping."""
    load_time = F.col("modified_dttm")
    non_null_months = [month for month in months if month]
    condition = load_time.isNull() & (0 in months)
    if non_null_months:
        data_type = history.select(load_time).schema[0].dataType
        first, last = (
            F.make_date(*map(F.lit, divmod(month, 100)), F.lit(1))
            for month in (non_null_months[0], non_null_months[-1])
        )
        condition |= (load_time >= first.cast(data_type)) & (
            load_time < F.add_months(last, 1).cast(data_type)
        )
    return history.filter(condition)


class SalesStore:
    """A table that stores the latest full record per product, location, customer, channel and day.

    It is partitioned by sales month, and a merge rewrites only the affected partitions. Deletions are kept as
    tombstones, so a late or replayed batch cannot restore a deleted row. Rows with a null key column are quarantined
    in separate partitions, in the same pass and the same commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = PartitionedTable(spark, f"{folder}/sell_out_versions")

    def merge(self, *batches: DataFrame) -> None:
        """Upsert one or more batches in a single commit. The merge is idempotent and independent of batch order."""
        for batch in batches:
            require_columns(
                batch,
                [*SALES_KEY, *SALES_TIE_BREAKERS, "modified_dttm", "delete_flg"],
                "A delivery",
            )
        df = union_by_name(batches)
        has_null_key = any_null(SALES_KEY)
        quarantine_partition = F.concat(
            F.lit(_REJECTED_PREFIX), _month_key("modified_dttm").cast("string")
        )
        partition = F.when(has_null_key, quarantine_partition).otherwise(
            _month_key("period_dt").cast("string")
        )
        if self._table.partitions():
            df = self._table.read(_collect_distinct_values(df, partition)).unionByName(
                df
            )

        # Deduplicate rows with a null key on all columns, so only exact duplicates are dropped.
        keyed_df = df.withColumn(
            "_keyless", F.when(has_null_key, F.struct(*df.columns))
        )
        latest_df = get_latest_versions(
            keyed_df, [*SALES_KEY, "_keyless"], SALES_TIE_BREAKERS
        ).drop("_keyless")
        # Rebalance so that each month's file count depends on its size, instead of writing one file per task.
        self._table.replace(
            latest_df.withColumn("month", partition).hint("rebalance", "month"), "month"
        )

    def backfill(self, history: DataFrame, months_per_merge: int = 12) -> None:
        """Merge historical rows in batches of ``modified_dttm`` months, treating null timestamps as one extra month."""
        months = _collect_distinct_values(history, _month_key("modified_dttm"))
        for offset in range(0, max(len(months), 1), months_per_merge):
            self.merge(
                filter_by_load_months(
                    history, months[offset : offset + months_per_merge]
                )
            )

    def current(self) -> DataFrame:
        """Return the current rows, excluding tombstones and quarantined rows."""
        months = [
            name
            for name in self._table.partitions()
            if not name.startswith(_REJECTED_PREFIX)
        ]
        return self._table.read(months).filter(~is_deletion())

    def quarantine(self) -> DataFrame:
        """Return the distinct rows rejected for having a null key column."""
        return self._table.read(
            name
            for name in self._table.partitions()
            if name.startswith(_REJECTED_PREFIX)
        )


@dataclass(frozen=True)
class ScreenedSales:
    """The stored clean rows, and the stored rejected rows with their flags. Together they cover every input row."""

    clean: DataFrame
    rejected: DataFrame


def quarantine_sales(
    sales: DataFrame,
    stock: DataFrame,
    hierarchies: Mapping[Dimension, DataFrame],
    target: VersionedTable,
) -> ScreenedSales:
    """Split sales into ``verdict=clean`` and ``verdict=rejected`` partitions and replace both atomically."""
    verdict = F.expr(f"if({' OR '.join(SALES_FLAGS)}, 'rejected', 'clean')")
    classified_df = flag_invalid_sales(sales, stock, hierarchies).withColumn(
        "verdict", verdict
    )
    published_df = target.publish(classified_df, partition_by=["verdict"])
    return ScreenedSales(
        clean=published_df.filter("verdict = 'clean'").drop("verdict", *SALES_FLAGS),
        rejected=published_df.filter("verdict = 'rejected'").drop("verdict"),
    )
