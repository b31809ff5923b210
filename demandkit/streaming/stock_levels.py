"""Track the latest stock level per product and location from a stream with late data, corrections and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints, stash
from demandkit.functions.columns import any_null
from demandkit.model import PRODUCT_LOCATION
from demandkit.operators.corrections import is_deletion, get_latest_versions
from demandkit.operators.frames import empty_table, union_by_name
from demandkit.sources.versions import KeyedTable
from demandkit.streaming.sinks import Destination, LiveTable, append_rows

_STOCK_KEY = list(PRODUCT_LOCATION)
_DAILY_KEY = [*_STOCK_KEY, "period_dt"]
_LEVEL_COLUMNS = ["period_dt", "stock_qty", "modified_dttm"]


def maintain_stock_levels(stock_df: DataFrame, destination: Destination) -> LiveTable:
    """Maintain ``stock_levels``: the latest version of the most recent non-deleted day per product and location.

    The query is stateless. Each micro-batch is merged with the latest versions of its days in ``stock_days``, including
    tombstones, so replaying a batch is idempotent. Rows with a null key column are written to ``stock_rejects``.
    """
    spark = stock_df.sparkSession
    daily_table, levels_table = (
        KeyedTable(spark, destination.table(name))
        for name in ("stock_days", "stock_levels")
    )
    has_null_key = any_null(_DAILY_KEY)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if daily_table.exists():
            # This lower bound is pushed down to the daily table scan, so files with older dates can be skipped.
            bounded_df = batch_df.filter(
                F.col("period_dt") >= batch_df.agg(F.min("period_dt")).first()[0]
            )
            batch_df = batch_df.unionByName(
                daily_table.read(only=bounded_df.select(*_DAILY_KEY).distinct())
            )
        latest_df = stash(get_latest_versions(batch_df, _DAILY_KEY, ["stock_qty"]))
        try:
            daily_table.upsert(latest_df, _DAILY_KEY)
            levels_table.upsert(
                _compute_updated_levels(latest_df, daily_table, levels_table),
                _STOCK_KEY,
            )
        finally:
            delete_checkpoints(latest_df)

    def read() -> DataFrame:
        return (
            levels_table.read()
            if levels_table.exists()
            else empty_table(
                spark, stock_df.select(*_STOCK_KEY, *_LEVEL_COLUMNS).schema.toDDL()
            )
        )

    valid_df = stock_df.filter(~has_null_key).select(
        *_STOCK_KEY, *_LEVEL_COLUMNS, "delete_flg"
    )
    upsert_query = destination.start(
        valid_df.writeStream.foreachBatch(upsert_batch), "stock_levels"
    )
    return LiveTable(
        [
            upsert_query,
            *append_rows(
                stock_df.filter(has_null_key), destination, "stock_rejects"
            ).queries,
        ],
        read,
    )


def _compute_updated_levels(
    updates_df: DataFrame, daily_table: KeyedTable, levels_table: KeyedTable
) -> DataFrame:
    """Compute the new stock level for each product and location in ``updates_df``.

    The new level is the latest of the updated days and the current level. An earlier day is restored only if the
    current level's day was deleted, so history is read only for those keys and skipped if the batch has none.
    """
    candidate_dfs = [updates_df]
    if levels_table.exists():
        current_df = levels_table.read(only=updates_df.select(*_STOCK_KEY).distinct())
        candidate_dfs.append(current_df.join(updates_df, _DAILY_KEY, "left_anti"))
        deleted_keys_df = current_df.join(
            updates_df.filter(is_deletion()), _DAILY_KEY, "left_semi"
        ).select(*_STOCK_KEY)
        if not deleted_keys_df.isEmpty():
            candidate_dfs.append(daily_table.read(only=deleted_keys_df))
    active_level = F.when(~is_deletion(), F.struct(*_LEVEL_COLUMNS))
    latest_df = (
        union_by_name(candidate_dfs)
        .groupBy(*_STOCK_KEY)
        .agg(F.max(active_level).alias("_latest"))
    )
    return latest_df.select(
        *_STOCK_KEY, "_latest.*", F.isnotnull("_latest").alias(KeyedTable.LIVE)
    )
