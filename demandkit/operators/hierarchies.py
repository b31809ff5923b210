"""Operations on dimension hierarchies, which have one row per leaf.

Hierarchies grow with the business, so they are broadcast only when small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.model import Dimension
from demandkit.operators.frames import empty_table, explode_cases, union_by_name
from demandkit.operators.joins import null_safe_join, lookup_join


def roll_up(
    leaf_totals: DataFrame,
    dimension: Dimension,
    hierarchy: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum measures, already aggregated per leaf and ``by``, at every level from the top down to the leaves.

    Null and unknown leaves are assigned to the null node of each level, so that all levels have the same total.
    """
    path = F.array(*dimension.level_columns(hierarchy), dimension.leaf)
    with_paths = leaf_totals.join(
        hierarchy.select(dimension.leaf, path.alias("_path")), dimension.leaf, "left"
    )
    levels = F.explode(F.lit(list(range(1, dimension.leaf_level(hierarchy) + 1))))
    return (
        with_paths.withColumn(dimension.level, levels)
        .groupBy(
            dimension.level,
            F.element_at("_path", F.col(dimension.level)).alias(dimension.node),
            *by,
        )
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )


def map_to_level(
    df: DataFrame,
    dimension: Dimension,
    hierarchy: DataFrame,
    level_column: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``level_column`` node for each row's leaf, dropping rows that have no such node."""
    nodes = hierarchy.select(dimension.leaf, level_column).dropna()
    return lookup_join(df, nodes, [dimension.leaf], keyed_like=keyed_like)


def flag_known_members(
    df: DataFrame, column: str, members: DataFrame, flag: str, keyed_like: DataFrame
) -> DataFrame:
    """Add the boolean ``flag``: whether ``column`` is non-null and in ``members``, a single column of unique values."""
    known_members = members.toDF(column).dropna().withColumn(flag, F.lit(True))
    return lookup_join(
        df, known_members, [column], "left", keyed_like=keyed_like
    ).withColumn(flag, F.isnotnull(flag))


def find_parent_conflicts(hierarchies: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return nodes with multiple parents: one row per node and parent, with counts of ``leaves`` and ``parents``."""
    spark = next(iter(hierarchies.values())).sparkSession
    parent_edges = [
        empty_table(
            spark, "dimension string, lvl int, node_id bigint, parent_id bigint"
        )
    ]
    for dimension, hierarchy in hierarchies.items():
        cases = [
            {"lvl": level, "node_id": F.col(node), "parent_id": F.col(parent)}
            for level, (parent, node) in enumerate(
                pairwise(dimension.level_columns(hierarchy)), start=2
            )
        ]
        if cases:
            parent_edges.append(
                hierarchy.select(
                    F.lit(dimension.name).alias("dimension"), explode_cases(cases)
                )
            )

    node_keys = ["dimension", "lvl", "node_id"]
    leaf_counts = (
        union_by_name(parent_edges)
        .dropna()
        .groupBy(*node_keys, "parent_id")
        .agg(F.count("*").alias("leaves"))
    )
    conflicts = (
        leaf_counts.groupBy(*node_keys)
        .agg(F.count("*").alias("parents"))
        .filter("parents > 1")
    )
    return null_safe_join(leaf_counts, conflicts, node_keys)


def match_scopes(
    members: DataFrame,
    rules: DataFrame,
    on: Sequence[str],
    hierarchies: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Join members to the rules that have the same ``on`` values and a matching scope in every dimension.

    Members have leaf ids (``location_id``) and rules have scopes (``location_lvl_id``). A scope matches a leaf if it
    is null, the leaf itself or one of its ancestors. Members are exploded into their candidate scopes, one dimension at
    a time, and filtered to those that some rule uses. All joins are therefore equi-joins, which avoids a cross join for
    a product with many members and many rules.
    """
    matched, join_keys = members, list(on)
    for index, (dimension, hierarchy) in enumerate(hierarchies.items()):
        if index:
            matched = null_safe_join(
                matched, rules.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        levels = dimension.level_columns(hierarchy)
        scopes = F.array_distinct(F.array(F.lit(None), dimension.leaf, *levels))
        ancestors = hierarchy.select(dimension.leaf, *levels)
        with_ancestors = lookup_join(
            matched, ancestors, [dimension.leaf], "left", keyed_like=members
        )
        matched = with_ancestors.withColumn(dimension.node, F.explode(scopes)).drop(
            *levels
        )
        join_keys.append(dimension.node)
    return null_safe_join(matched, rules, join_keys).drop(*join_keys[len(on) :])
