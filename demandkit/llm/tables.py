"""Checkpoint and lookup join helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints, get_shuffle_partitions, stash
from demandkit.session import temporary_settings

# Tables of a few fixed-width columns may be broadcast up to this many rows, which is under 20 MB.
BROADCAST_ROWS = 100_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as a long) and ``text``, to avoid name collisions and carrying unused columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def checkpoint_and_cleanup(
    frame: DataFrame, *obsolete_checkpoints: DataFrame
) -> DataFrame:
    """Checkpoint a phase's result to the shared directory and let Spark delete its upstream shuffle files.

    Peak disk usage is then that of the largest phase rather than the sum, and executor loss recomputes at most one phase.
    ``obsolete_checkpoints`` are earlier results that no later phase reads; they are deleted once this one is written.
    """
    with temporary_settings(frame.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        checkpointed_df = stash(frame)
    delete_checkpoints(*obsolete_checkpoints)
    return checkpointed_df


def broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed table of fixed-width columns if it is small; otherwise joins shuffle."""
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= BROADCAST_ROWS
        else checkpointed_df
    )


def join_lookup(
    frame: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str = "doc_id"
) -> DataFrame:
    """Left-join a checkpointed lookup table with fixed-width columns and one row per ``key``, handling key skew.

    Above the broadcast threshold, keys are salted with a hash of ``salt_by``. Lookup rows are replicated once per salt
    value in use and joined on both key and salt, so no single task receives all rows of a hot key.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return frame.join(F.broadcast(lookup_df), key, "left")
    salt_col = unique_column_name(frame, "slice")
    salted_df = frame.withColumn(
        salt_col,
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(frame.sparkSession))),
    )
    salted_lookup_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, salt_col], "left").drop(salt_col)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
