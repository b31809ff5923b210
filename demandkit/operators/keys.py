"""Checks for key presence, orphan keys and duplicate keys.

Tables are compared by unioning their keys and aggregating once, rather than with pairwise joins. This takes one
shuffle for any number of tables, is null-safe, and partially aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import stash
from demandkit.functions import day_sets
from demandkit.functions.columns import literal_at, quoted
from demandkit.functions.periods import period_start
from demandkit.operators.checks import KeyCheck, pair_label
from demandkit.operators.frames import explode_cases, union_by_name
from demandkit.operators.joins import null_safe_join, lookup_join


def _presence_flag(table: str) -> str:
    return quoted(f"in_{table}")


def _is_orphan(table: str, reference: str) -> str:
    return f"{_presence_flag(table)} AND NOT {_presence_flag(reference)}"


def compute_key_presence(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct key tuple across all tables, with a boolean ``in_{name}`` column per table."""
    columns = [quoted(key) for key in keys]
    tagged = union_by_name(
        table.selectExpr(*columns, f"{i} AS _table")
        for i, table in enumerate(tables.values())
    )
    flags = [
        F.expr(f"bool_or(_table = {i}) AS {_presence_flag(name)}")
        for i, name in enumerate(tables)
    ]
    return tagged.groupBy(*columns).agg(*flags)


def orphan_keys(
    table: DataFrame, reference: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct keys of ``table`` missing from ``reference``. ``keys`` defaults to all shared ID columns."""
    tables = {"first": table, "second": reference}
    check = KeyCheck(*tables, None if keys is None else tuple(keys)).resolve(tables)
    return (
        compute_key_presence(tables, check.keys)
        .filter(_is_orphan(*tables))
        .select(*map(quoted, check.keys))
    )


def _mask_unused_keys(used_keys: Collection[str], keys: Sequence[str]) -> list[str]:
    """Return a select expression for each of ``keys``, replacing those not in ``used_keys`` with null."""
    return [
        quoted(key) if key in used_keys else f"NULL AS {quoted(key)}" for key in keys
    ]


def _presence_by_grain(
    df: DataFrame, keys: Sequence[str], grains: Mapping[frozenset[str], set[str]]
) -> DataFrame:
    """Aggregate presence flags at each grain (a key subset, indexed by ``_grain``) for the tables compared at that grain."""
    flags = [_presence_flag(name) for name in sorted(set().union(*grains.values()))]
    grain_structs = []
    for i, (grain, table_names) in enumerate(grains.items()):
        in_any_table = " OR ".join(map(_presence_flag, sorted(table_names)))
        grain_structs.append(
            f"struct(if({in_any_table}, {i}, NULL) AS _grain, {', '.join(_mask_unused_keys(grain, keys))})"
        )
    return (
        df.selectExpr(*flags, f"inline(array({', '.join(grain_structs)}))")
        .filter("_grain IS NOT NULL")
        .groupBy("_grain", *map(quoted, keys))
        .agg(*[F.expr(f"bool_or({flag}) AS {flag}") for flag in flags])
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], checks: Mapping[int, KeyCheck]
) -> DataFrame:
    """Return orphan keys for resolved checks, with warning columns and ``check_no``. Unused key columns are null.

    Each table is scanned and shuffled once, at the finest grain its checks require. Checks at coarser grains
    re-aggregate those distinct keys in a single additional shuffle. If every check uses a single ID column, composite
    keys are not needed and only the second shuffle runs.
    """
    keys = list(dict.fromkeys(key for check in checks.values() for key in check.keys))
    keys_by_table: dict[str, set[str]] = defaultdict(set)
    grains: dict[frozenset[str], set[str]] = defaultdict(set)
    for check in checks.values():
        grains[frozenset(check.keys)].update(check.tables)
        for name in check.tables:
            keys_by_table[name].update(check.keys)

    key_dfs = {
        name: tables[name].selectExpr(*_mask_unused_keys(used_keys, keys))
        for name, used_keys in keys_by_table.items()
    }
    if len(grains) == 1:
        presence = compute_key_presence(key_dfs, keys).withColumn("_grain", F.lit(0))
    elif all(len(grain) == 1 for grain in grains):
        flags = {
            name: [f"{other == name} AS {_presence_flag(other)}" for other in key_dfs]
            for name in key_dfs
        }
        presence = _presence_by_grain(
            union_by_name(
                key_dfs[name].selectExpr("*", *flags[name]) for name in key_dfs
            ),
            keys,
            grains,
        )
    else:
        presence = _presence_by_grain(compute_key_presence(key_dfs, keys), keys, grains)
    conditions = [
        f"_grain = {list(grains).index(frozenset(check.keys))} AND {_is_orphan(*check.tables)}"
        for check in checks.values()
    ]
    table_pairs = [check.tables for check in checks.values()]
    results = presence.selectExpr(
        *map(quoted, keys),
        f"posexplode(array({', '.join(conditions)})) AS (_check, _orphan)",
    )
    return results.filter("_orphan").select(
        *map(quoted, keys),
        literal_at("_check", [pair_label(*pair) for pair in table_pairs]).alias(
            "input_table"
        ),
        F.lit(KeyCheck.warning_type).alias("warning_type"),
        literal_at(
            "_check",
            [f"IDs from {table} not found in {other}" for table, other in table_pairs],
        ).alias("warning"),
        literal_at("_check", checks).alias("check_no"),
    )


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``table.column`` value exists in one of the ``target_columns`` of ``target``."""

    table: str
    column: str
    target: str
    target_columns: tuple[str, ...]


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, return the values missing from its target (``orphan_id``) and their row counts."""
    key_dfs = []
    for i, fk in enumerate(foreign_keys):
        target_cols = ", ".join(map(quoted, fk.target_columns))
        key_dfs += [
            tables[fk.table].selectExpr(
                f"{i} AS _key", f"{quoted(fk.column)} AS orphan_id", "false AS _known"
            ),
            tables[fk.target].selectExpr(
                f"{i} AS _key",
                f"explode(array({target_cols})) AS orphan_id",
                "true AS _known",
            ),
        ]
    grouped = (
        union_by_name(key_dfs)
        .filter("orphan_id IS NOT NULL")
        .groupBy("_key", "orphan_id")
    )
    return (
        grouped.agg(
            F.count("*").alias("row_count"), F.bool_or("_known").alias("_known")
        )
        .filter("NOT _known")
        .select(
            literal_at("_key", [fk.table for fk in foreign_keys]).alias("input_table"),
            literal_at("_key", [fk.column for fk in foreign_keys]).alias(
                "input_column"
            ),
            "orphan_id",
            "row_count",
        )
    )


def find_duplicate_keys(
    table: DataFrame,
    id_cols: Sequence[str],
    quantity_col: str,
    date_col: str = "period_dt",
) -> DataFrame:
    """Return duplicate (ID, date) keys with their ``row_count``, ``distinct_rows`` and ``distinct_quantities``.

    Full rows are compared only for candidate dates, found by a small bitmask aggregation per date block. A date that
    occurs twice is set in the block's ``bit_or`` but not in its ``bit_xor``. If such pairs do not account for the block's
    row count, some date occurs more than twice, and every date in the block becomes a candidate.
    """
    df = table.withColumns(
        {
            "_block": day_sets.block_index(date_col),
            "_day": day_sets.single_day_mask(date_col),
        }
    )
    even_mask = "bit_or(_day) & ~bit_xor(_day)"
    candidate_mask = F.expr(
        f"if(count(*) = bit_count(bit_or(_day)) + bit_count({even_mask}), {even_mask}, bit_or(_day))"
    )
    candidates = stash(
        df.groupBy(*id_cols, "_block")
        .agg(candidate_mask.alias("_suspects"))
        .filter("_suspects <> 0")
    )
    return (
        lookup_join(
            df,
            candidates,
            [*id_cols, "_block"],
            "left_semi",
            F.expr("_suspects & _day <> 0"),
        )
        .groupBy(*map(quoted, table.columns))
        .agg(F.count("*").alias("_rows"))
        .groupBy(*id_cols, date_col, quantity_col)
        .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_versions"))
        .groupBy(*id_cols, date_col)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_versions").alias("distinct_rows"),
            F.count("*").alias("distinct_quantities"),
        )
        .filter("row_count > 1")
    )


def orphan_volume(
    facts: DataFrame,
    references: Mapping[str, DataFrame],
    keys: Sequence[str],
    quantity_col: str,
    date_col: str = "period_dt",
) -> DataFrame:
    """Return the fact row count, orphan row count and absolute orphan quantity per reference table and month.

    Each reference table is joined on the subset of ``keys`` it contains. Facts are pre-aggregated by that join key and
    month, so each key contributes at most one row per month to the join.
    """
    join_keys_per_table = [
        [key for key in keys if key in reference.columns]
        for reference in references.values()
    ]
    grain = ["_table", *keys]
    totals = [F.sum("_rows").alias("_rows"), F.sum("_quantity").alias("_quantity")]
    cases = [
        {"_table": i, **{key: F.col(key) if key in join_keys else None for key in keys}}
        for i, join_keys in enumerate(join_keys_per_table)
    ]
    monthly = (
        facts.groupBy(*keys, period_start(date_col, "M").alias("month_start"))
        .agg(F.count("*").alias("_rows"), F.sum(F.abs(quantity_col)).alias("_quantity"))
        .select("month_start", "_rows", "_quantity", explode_cases(cases))
        .groupBy(*grain, "month_start")
        .agg(*totals)
    )
    reference_keys = union_by_name(
        reference.selectExpr(
            f"{i} AS _table",
            *[key if key in join_keys else f"NULL AS {key}" for key in keys],
        )
        for i, (reference, join_keys) in enumerate(
            zip(references.values(), join_keys_per_table)
        )
    )
    return (
        null_safe_join(
            monthly,
            reference_keys.distinct().withColumn("_known", F.lit(True)),
            grain,
            "left",
        )
        .groupBy(literal_at("_table", references).alias("other_table"), "month_start")
        .agg(
            F.expr("sum(_rows) AS total_rows"),
            F.expr(
                "coalesce(sum(_rows) FILTER (WHERE _known IS NULL), 0) AS orphan_rows"
            ),
            F.expr(
                "coalesce(sum(_quantity) FILTER (WHERE _known IS NULL), 0) AS orphan_qty"
            ),
        )
    )
