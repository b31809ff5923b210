"""Deduplication of versioned records, where corrections and deletions arrive as new rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_deletion() -> Column:
    """Return a predicate that is true when ``delete_flg`` is 1 and false for any other value, including null."""
    return F.expr("delete_flg <=> 1")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, including deletions.

    Records are ranked by latest ``modified_dttm``, then deletions first, then ``tie_breakers`` descending with nulls
    last. The other columns break any remaining ties, so the result is independent of row order and batching. Using a
    plain ``max`` allows partial aggregation before the shuffle and supports streaming DataFrames.
    """
    order_cols = ["modified_dttm", *tie_breakers]
    remaining_cols = [
        name for name in df.columns if name.lower() not in (*keys, *order_cols)
    ]
    latest_record = F.max(
        F.struct(
            "modified_dttm",
            is_deletion().alias("_deletion"),
            *tie_breakers,
            *remaining_cols,
        )
    )
    return (
        df.groupBy(*keys)
        .agg(latest_record.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )
