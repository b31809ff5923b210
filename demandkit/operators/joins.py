"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import can_broadcast, get_shuffle_partitions
from demandkit.functions.columns import get_column_types, hash_columns, quoted

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning; all rows are still joined.
_PROBED_SHARE = 0.005
_MIN_HOT_KEY_SAMPLES = 20

# Any key beyond this limit has under 2% of the rows and is left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 50

# Salt buckets hash to arbitrary partitions, so a hot key gets several for each partition it would fill.
_SALT_BUCKETS_PER_PARTITION = 4


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on null-safe key equality and an optional ``where`` condition.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a plain equi-join would reuse
    the partitioning of a right side that was just grouped by the same keys. Null-safe keys are hashed differently, so
    each side gets its own shuffle and skew join optimization can still apply.
    """
    aliases, key_conditions = _build_join_conditions(keys)
    return _join(left, right, aliases, " AND ".join(key_conditions), how, where)


def _build_join_conditions(keys: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Return aliases for the right-side join keys and a null-safe equality condition for each key."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    return aliases, [f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()]


def _join(
    left: DataFrame,
    right: DataFrame,
    aliases: dict[str, str],
    on: str,
    how: str,
    where: Column | None,
) -> DataFrame:
    condition = F.expr(on) if where is None else F.expr(on) & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`null_safe_join` to facts that cannot be pre-aggregated and a lookup table with few rows per key.

    The lookup table is broadcast if it fits within Spark's broadcast threshold. Otherwise, both sides are shuffled and
    sorted by a single key hash, which is much faster than using several columns; the keys are then compared exactly.

    Hot keys in ``facts`` are salted, and only the lookup rows for those keys are replicated to every salt bucket. The
    salt is derived from a row's partition ID, so it is stable across task retries. Hot key detection eagerly runs a
    small job; if ``facts`` is expensive to compute, pass a DataFrame with a similar key distribution, such as its
    source, as ``keyed_like``.
    """
    if can_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how, where)
    sample_source = facts if keyed_like is None else keyed_like
    fact_types = get_column_types(facts)
    lookup_types = get_column_types(lookup)
    # Equal keys produce equal hashes only if their data types also match.
    if can_broadcast(sample_source) or any(
        fact_types[key.lower()] != lookup_types[key.lower()] for key in keys
    ):
        return null_safe_join(facts, lookup, keys, how, where)

    fact_hash = lookup_hash = hash_columns(keys)
    if salt_buckets := _estimate_salt_buckets(sample_source, keys):
        bucket_counts = F.map_from_arrays(
            F.lit(list(salt_buckets)).cast("array<bigint>"),
            F.lit(list(salt_buckets.values())),
        )
        num_buckets = F.coalesce(
            F.try_element_at(bucket_counts, hash_columns(keys)), F.lit(1)
        )
        lookup = lookup.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        fact_hash = fact_hash.bitwiseXOR(F.spark_partition_id() % num_buckets)
        lookup_hash = lookup_hash.bitwiseXOR(F.col("_slice"))

    aliases, key_conditions = _build_join_conditions(keys)
    # Wrap the comparisons in ``least`` so Spark applies them as a filter rather than as extra join keys to sort by.
    on = f"_route = _table_route AND least(true, {', '.join(key_conditions)})"
    hashed_dfs = facts.withColumn("_route", fact_hash), lookup.withColumn(
        "_table_route", lookup_hash
    )
    return _join(*hashed_dfs, aliases, on, how, where).drop(
        "_route", "_table_route", "_slice"
    )


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt bucket count, by key hash, for each key large enough to fill a shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.sample(_PROBED_SHARE, seed=0).select(hash_columns(keys).alias("key"))
    # The rollup adds a grand total row with a null key.
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(_MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    partition_loads = {
        key: count / total * num_partitions
        for key, count in counts.items()
        if count >= _MIN_HOT_KEY_SAMPLES
    }
    return {
        key: math.ceil(load * _SALT_BUCKETS_PER_PARTITION)
        for key, load in partition_loads.items()
        if load >= 1
    }
