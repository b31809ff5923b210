"""Table profiling ahead of the full checks: exact statistics and estimates from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from demandkit.execution import run_concurrently
from demandkit.functions.columns import (
    get_column_types,
    hash_columns,
    literal_at,
    quoted,
)
from demandkit.functions.text_dates import cast_date_columns
from demandkit.operators.checks import pair_label
from demandkit.operators.frames import explode_cases, small_table, union_by_name

# 2**16 buckets give distinct counts a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16

# At this sample size, the standard error of a missing percentage is below 0.15 percentage points or 1/70 of its value.
_KEY_SAMPLE_SIZE = 50_000

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def measure_profile(df: DataFrame) -> DataFrame:
    """Profile each fractional column (``input_column``) in one scan: null, negative and zero counts, range and mean."""
    measures = [
        name
        for name, data_type in get_column_types(df).items()
        if isinstance(data_type, FractionalType)
    ]
    if not measures:
        raise ValueError("The table has no measures to profile")
    statistics = [F.expr(f"""struct(
                count(*) AS row_count, count(*) - count({value}) AS null_count,
                count_if({value} < 0) AS negative_count, count_if({value} = 0) AS zero_count,
                double(min({value})) AS min_value, double(max({value})) AS max_value, double(avg({value})) AS mean_value
            )""") for value in map(quoted, measures)]
    per_measure = df.agg(F.array(*statistics).alias("_all")).selectExpr(
        "posexplode(_all) AS (_number, _one)"
    )
    return per_measure.select(
        literal_at("_number", measures).alias("input_column"), "_one.*"
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile and exact ``value_count`` for each column and percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    agg_exprs = [
        F.struct(
            F.lit(name).alias("input_column"),
            F.count(quoted(name)).alias("value_count"),
            F.percentile_approx(
                F.col(quoted(name)).cast("double"), fractions, _QUANTILE_ACCURACY
            ).alias("_values"),
        )
        for name in columns
    ]
    per_column = df.agg(F.array(*agg_exprs).alias("_all")).selectExpr("inline(_all)")
    per_percentile = per_column.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("_number", "percentile")
    )
    return per_percentile.selectExpr(
        "input_column", "percentile", "value_count", "_values[_number] AS approx_value"
    )


def approximate_key_counts(
    df: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct key count per grain, without shuffling the data."""
    sketches = [
        F.hll_sketch_agg(hash_columns(keys), _DISTINCT_SKETCH_BITS)
        for keys in grains.values()
    ]
    totals = df.agg(
        F.count("*").alias("_rows"),
        F.array(*map(F.hll_sketch_estimate, sketches)).alias("_keys"),
    )
    return totals.select(
        explode_cases(
            {
                "grain": grain,
                "row_count": F.col("_rows"),
                "approx_keys": F.get("_keys", index),
            }
            for index, grain in enumerate(grains)
        )
    )


def approximate_missing_shares(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    threshold: float,
    date_column: str = "period_dt",
) -> DataFrame:
    """For each ordered table pair, estimate the percentage of the first table's key-days missing from the second.

    The key-days with the smallest hashes form a uniform fixed-size (bottom-k) sample; smaller tables are used in full.
    The sample is broadcast and checked against every row of the other tables, regardless of their size.
    """
    names = list(tables)
    hashed = union_by_name(
        cast_date_columns(df, [date_column]).select(
            *keys, date_column, F.lit(index).alias("_table")
        )
        for index, df in enumerate(tables.values())
    ).select(
        "_table",
        F.shiftrightunsigned(hash_columns([*keys, date_column]), 1).alias("_hash"),
    )
    cardinalities = dict(
        hashed.groupBy("_table")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_hash")))
        .collect()
    )

    def count_sample_matches(index: int) -> dict[int, int]:
        # The sampled hashes fall below this bound, so rows above it can skip both the shuffle and the lookup.
        max_hash = min(
            3 * _KEY_SAMPLE_SIZE * 2**62 // cardinalities.get(index, 1), 2**63 - 1
        )
        candidates = hashed.filter(F.col("_hash") <= max_hash)
        sample = (
            candidates.filter(F.col("_table") == index)
            .select("_hash")
            .distinct()
            .orderBy("_hash")
            .limit(_KEY_SAMPLE_SIZE)
        )
        return dict(
            candidates.join(F.broadcast(sample), "_hash")
            .groupBy("_table")
            .agg(F.count_distinct("_hash"))
            .collect()
        )

    matches = run_concurrently(
        hashed.sparkSession, count_sample_matches, range(len(names))
    )
    missing_pcts = {}
    for left, right in permutations(range(len(names)), 2):
        sample_size = matches[left].get(left, 0)
        missing_pcts[names[left], names[right]] = (
            (sample_size - matches[left].get(right, 0)) / sample_size * 100
            if sample_size
            else 0.0
        )
    rows = [
        (pair_label(*pair), pct, pct > threshold) for pair, pct in missing_pcts.items()
    ]
    schema = "input_table string, approx_missing_pct double, over_threshold boolean"
    return small_table(hashed.sparkSession, rows, schema)


def approximate_orphan_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``df`` that are missing from ``reference_df``, by comparing 64-bit hashes.

    Only eight bytes per reference key are shuffled or broadcast, regardless of key width. Equal keys have equal
    hashes, so there are no false positives; an orphan key is missed only on a hash collision.
    """
    source_keys = df.select(*keys)
    reference_keys = reference_df.select(*keys)
    # Hashes depend on the data type, so coerce both sides to common types first.
    source_keys, reference_keys = union_by_name(
        [source_keys, reference_keys.limit(0)]
    ), union_by_name([reference_keys, source_keys.limit(0)])
    reference_hashes = reference_keys.select(
        hash_columns(keys).alias("_known")
    ).distinct()
    return source_keys.distinct().join(
        reference_hashes, hash_columns(keys) == F.col("_known"), "left_anti"
    )
