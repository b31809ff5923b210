"""Data quality checks that validate life-cycle tables before they are used to reallocate forecast volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import stash, tidies_up
from demandkit.model import DIMENSIONS, END_OF_LIFE, Dimension
from demandkit.operators.frames import (
    conform_to_schema,
    union_by_name,
    union_with_source,
)
from demandkit.operators.intervals import merge_intervals, select_valid_intervals
from demandkit.operators.joins import lookup_join

FLAGS = (
    "unknown_member",
    "unknown_successor",
    "unknown_scope",
    "bad_interval",
    "bad_share",
    "conflicting",
)

_SCOPE_COLUMNS = [dimension.node for dimension in DIMENSIONS]
_MEMBER_KEY = ["dimension", "member_id"]
_PERIOD_KEY = [
    *_MEMBER_KEY,
    *_SCOPE_COLUMNS,
    "period_start_dt",
    "period_end_dt",
    "period_type",
]
_AUDIT_SCHEMA = f"""
    member_id bigint, {", ".join(f"{scope} bigint" for scope in _SCOPE_COLUMNS)}, period_start_dt date, period_end_dt date,
    successor_id bigint, relation_share double, period_type string
"""


def audit_life_cycles(
    life_cycle_tables: Mapping[Dimension, DataFrame],
    hierarchies: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Return the invalid rows of each life-cycle table in a common schema with the ``FLAGS`` columns, keeping duplicates.

    A row is invalid if its member or successor is not a leaf, a scope is not a hierarchy node, its period has no start
    or ends before it starts, or it has a successor without a positive share. Rows are ``conflicting`` if they mark the
    same member as both active and end-of-life on overlapping dates, with scopes that intersect in every dimension.
    """
    renamed = {
        dimension.name: df.withColumnsRenamed(
            {dimension.leaf: "member_id", dimension.successor: "successor_id"}
        )
        for dimension, df in life_cycle_tables.items()
    }
    rows = union_with_source(
        {name: conform_to_schema(df, _AUDIT_SCHEMA) for name, df in renamed.items()},
        "dimension",
    )
    paths = {
        dimension.name: hierarchy.select(
            F.array(dimension.leaf, *dimension.level_columns(hierarchy)).alias("_path")
        )
        for dimension, hierarchy in hierarchies.items()
    }
    path_nodes = (
        union_with_source(paths, "dimension")
        .select("*", F.posexplode("_path").alias("_place", "_id"))
        .dropna()
    )
    nodes = stash(
        path_nodes.groupBy("dimension", "_id").agg(
            (F.min("_place") == 0).alias("_is_leaf")
        )
    )

    joined = lookup_join(
        rows, _find_conflicting_periods(rows, path_nodes), _PERIOD_KEY, "left"
    )
    for name in ("member_id", "successor_id"):
        leaves = nodes.filter("_is_leaf").toDF("dimension", name, f"_{name}")
        joined = lookup_join(
            joined, leaves, ["dimension", name], "left", keyed_like=rows
        )
    for dimension in DIMENSIONS:
        valid_scopes = nodes.filter(F.col("dimension") == dimension.name).select(
            "_id", "_is_leaf"
        )
        valid_scopes = valid_scopes.toDF(dimension.node, f"_{dimension.node}")
        joined = lookup_join(
            joined, valid_scopes, [dimension.node], "left", keyed_like=rows
        )

    return joined.selectExpr(
        *rows.columns,
        "_member_id IS NULL AS unknown_member",
        "successor_id IS NOT NULL AND _successor_id IS NULL AS unknown_successor",
        " OR ".join(
            f"{scope} IS NOT NULL AND _{scope} IS NULL" for scope in _SCOPE_COLUMNS
        )
        + " AS unknown_scope",
        "period_start_dt IS NULL OR (period_end_dt < period_start_dt) IS TRUE AS bad_interval",
        "successor_id IS NOT NULL AND (relation_share > 0) IS NOT TRUE AS bad_share",
        "_conflicting IS NOT NULL AS conflicting",
    ).filter(" OR ".join(FLAGS))


@tidies_up
def _find_conflicting_periods(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """Return distinct periods that overlap opposite-type periods, which are first merged per scope to limit join fan-out."""
    period_type = F.lower(F.trim("period_type"))
    filtered = rows.filter(
        F.col("member_id").isNotNull() & period_type.isin("active", END_OF_LIFE)
    )
    is_active = (period_type == "active").alias("_active")
    periods = select_valid_intervals(
        filtered, [*_PERIOD_KEY, is_active], "period_start_dt", "period_end_dt"
    )
    opposite_periods = merge_intervals(
        periods, [*_MEMBER_KEY, *_SCOPE_COLUMNS, "_active"]
    ).selectExpr(
        *_MEMBER_KEY,
        "NOT _active AS _active",
        "first_dt AS _from",
        "last_dt AS _to",
        *[f"{s} AS _{s}" for s in _SCOPE_COLUMNS],
    )
    overlaps = F.expr("_from <= last_dt AND _to >= first_dt")
    pairs = candidates = stash(
        lookup_join(
            periods.distinct(),
            opposite_periods,
            [*_MEMBER_KEY, "_active"],
            where=overlaps,
        )
    )

    # Two scopes intersect if both lie on the same leaf's path. Compute this only for scopes used by candidate pairs.
    candidate_scopes = union_by_name(
        candidates.dropna(subset=[scope, f"_{scope}"]).selectExpr(
            f"'{dim.name}' AS dimension", f"{scope} AS _id"
        )
        for dim, scope in zip(DIMENSIONS, _SCOPE_COLUMNS)
    )
    scope_paths = lookup_join(
        placed, candidate_scopes.distinct(), ["dimension", "_id"], "left_semi"
    )
    intersections = stash(
        scope_paths.select("dimension", "_id", F.explode("_path")).distinct()
    )
    for dimension in DIMENSIONS:
        scope_cols = [dimension.node, f"_{dimension.node}"]
        dim_intersections = intersections.filter(
            F.col("dimension") == dimension.name
        ).toDF("_meet", *scope_cols)
        joined = lookup_join(
            pairs, dim_intersections, scope_cols, "left", keyed_like=candidates
        )
        pairs = joined.filter(
            f"_meet IS NOT NULL OR {scope_cols[0]} IS NULL OR {scope_cols[1]} IS NULL"
        ).drop("_meet")
    return stash(
        pairs.select(*_PERIOD_KEY, F.lit(True).alias("_conflicting")).distinct()
    )
