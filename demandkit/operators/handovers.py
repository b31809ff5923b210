"""Reallocate the forecast volume of a product, location or customer during its life-cycle stop periods.

For a given day and series, a period applies only if it covers the day and its scopes match the series. If any
applicable period transfers volume, the volume is split among the listed successors by relation share. The same logic
is applied recursively to each successor until the volume reaches a member that

* is not stopped, which gives the status ``inherited``;
* is stopped without a transfer, which gives the status ``blocked``; or
* has no successor, is unknown, or has already been visited, which gives the end status defined by the rules.

Forecasts are made per product group, and each product in a group is assumed to have an equal share. For the same
reason, a product scope matches a series only if it is the group or one of its ancestors.

The computation runs on the life-cycle table, not on the forecast. Each forecast id is joined to the periods of all
members that its volume could reach. Its rows are grouped into a few *cases* by which of those periods' scopes they
match, and the graph is traversed once per case. A member has one row per date interval in which its own periods do not
change, and volume is propagated with joins, so a large product group is distributed over many tasks. Only members of
the same cycle share their intervals and are collected into one row, to find the exits from that cycle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.execution import (
    delete_checkpoints,
    get_shuffle_partitions,
    stash,
    stash_flagged,
    tidies_up,
)
from demandkit.model import (
    BLOCKED,
    CUSTOMER,
    END_OF_LIFE,
    FORECAST_IDS,
    LOCATION,
    PRODUCT,
    Dimension,
)
from demandkit.operators.graph import (
    propagate_to_sinks_temporal,
    compute_transitive_closure,
)
from demandkit.operators.hierarchies import flag_known_members
from demandkit.operators.intervals import coalesce_intervals, select_valid_intervals
from demandkit.operators.joins import null_safe_join, lookup_join
from demandkit.operators.splitting import END, START

CASE = "_case"
EXPOSED = "_exposed"

_SCOPES = ("_scopes0", "_scopes1", "_scopes2")
_CASE_INTERVAL_COLUMNS = ("_case_id", "first_dt", "last_dt")


@dataclass(frozen=True)
class LifeCycleRules:
    """Rules for interpreting the lower-case period types of a dimension's life-cycle table. ``None`` matches every type."""

    dimension: Dimension
    hand_over: tuple[str, ...] | None
    block: tuple[str, ...]
    ended_status: str


PRODUCT_RULES = LifeCycleRules(
    PRODUCT, hand_over=(END_OF_LIFE,), block=(BLOCKED,), ended_status="discontinued"
)
LOCATION_RULES = LifeCycleRules(
    LOCATION, hand_over=None, block=(), ended_status="location_closed"
)
CUSTOMER_RULES = LifeCycleRules(
    CUSTOMER, hand_over=(BLOCKED, END_OF_LIFE), block=(), ended_status="customer_closed"
)


class LifeCycleTransitions:
    """One dimension's life-cycle table, preprocessed for reuse across forecasts."""

    def __init__(
        self,
        life_cycle: DataFrame,
        rules: LifeCycleRules,
        hierarchies: Mapping[Dimension, DataFrame],
    ) -> None:
        self.unit = rules.dimension.forecast_column
        self._rules = rules
        self._hierarchies = hierarchies
        members = _members(rules.dimension, hierarchies[rules.dimension])
        stops = _get_stop_periods(life_cycle, rules)
        periods = lookup_join(
            stops, members.toDF("heir", "heir_unit"), ["heir"], "left"
        )
        # Volume blocked at an unknown member ends there, as if that member had no successor.
        periods = flag_known_members(
            periods, "holder", members.select("holder"), "_known", stops
        )
        periods = periods.withColumn(
            "hands_over", F.expr("hands_over OR NOT _known")
        ).drop("_known")

        links = stops.selectExpr("holder AS source", "coalesce(heir, holder) AS target")
        closure = compute_transitive_closure(links)
        reachable = (
            members.join(closure, F.col("holder") == F.col("source"))
            .groupBy(self.unit, F.col("target").alias("holder"))
            .agg((F.min("hops") == 0).alias("own"))
        )
        periods = lookup_join(
            reachable,
            periods,
            ["holder"],
            keyed_like=closure.selectExpr("target AS holder"),
        )
        periods = null_safe_join(
            periods, _find_cycle_members(links, closure), ["holder"], "left"
        ).distinct()
        self._periods, self._any_loop = stash_flagged(
            periods.selectExpr("*", "loop IS NOT NULL AS on_loop"), "on_loop"
        )
        self._sizes = members.groupBy(self.unit).agg(F.count("*").alias("_members"))
        date_bounds = F.min("first_dt").alias("_first"), F.max("last_dt").alias("_last")
        self._stopped_days = stash(
            self._periods.filter("own").groupBy(self.unit).agg(*date_bounds)
        )
        delete_checkpoints(closure)

    def mark_exposed(
        self,
        segments: DataFrame,
        condition: Column,
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``EXPOSED``: whether a row meets ``condition`` and overlaps the range from its id's first stop to its last."""
        join_condition = condition & F.expr(f"_first <= {END} AND _last >= {START}")
        joined = lookup_join(
            segments,
            self._stopped_days,
            [self.unit],
            "left",
            join_condition,
            keyed_like,
        )
        return joined.withColumn(EXPOSED, F.isnotnull("_first")).drop("_first", "_last")

    def series_cases(self, segments: DataFrame) -> DataFrame:
        """Return a checkpoint of the series that a period could affect, with their date range and ``CASE``.

        ``CASE`` lists the scopes that match the series. Its size is bounded by the depth of the hierarchies, regardless
        of how many scopes the periods reference.
        """
        series = segments.groupBy(*FORECAST_IDS).agg(
            F.min(START).alias(START), F.max(END).alias(END)
        )
        keys = [self.unit]
        for scope_column, dimension in zip(_SCOPES, self._rules.dimension.others()):
            scopes = _get_ancestor_scopes(
                dimension, self._hierarchies[dimension], scope_column
            )
            keys = [*keys, scope_column]
            series = lookup_join(
                series, scopes, [dimension.forecast_column], "left", keyed_like=segments
            )
            nodes = F.expr(
                f"explode(array_union(array(NULL, {dimension.forecast_column}), coalesce({scope_column}, array())))"
            )
            series = null_safe_join(
                series.withColumn(scope_column, nodes),
                self._periods.select(*keys).distinct(),
                keys,
                "left_semi",
            )
        matching_scopes = F.sort_array(F.collect_set(F.struct(*_SCOPES)))
        return stash(
            series.groupBy(*FORECAST_IDS, START, END).agg(matching_scopes.alias(CASE))
        )

    @tidies_up
    def volume_plan(self, series: DataFrame) -> DataFrame:
        """Return a checkpoint of the volume allocation for each forecast id and ``CASE`` in ``series``.

        Each row is an interval from ``first_dt`` to ``last_dt`` with a ``status``, the successor (``heir``) if inherited,
        and its fraction of the volume (``part``). A case's fractions sum to 1 on every day that its series span.
        """
        date_ranges = series.groupBy(self.unit, CASE).agg(
            F.min(START).alias("_from"), F.max(END).alias("_to")
        )
        cases = stash(
            null_safe_join(date_ranges, self._sizes, [self.unit]).withColumn(
                "_case_id", F.monotonically_increasing_id()
            )
        )
        stops = self._stops(cases)
        links, has_transfers = stash_flagged(self._links(stops), "onward")

        outcome_columns = [
            "origin AS _case_id",
            "first_dt",
            "last_dt",
            "label.status",
            "label.heir",
            "share",
        ]
        outcomes = links.filter("own AND NOT onward AND label IS NOT NULL").selectExpr(
            *outcome_columns
        )
        if has_transfers:
            outcomes = outcomes.union(
                propagate_to_sinks_temporal(
                    links.filter("own AND onward"), links
                ).selectExpr(*outcome_columns)
            )
        # The active share is the total member count minus the stopped members.
        members = cases.selectExpr(
            "_case_id", "_from", "_to", "'active'", "NULL", "_members"
        )
        stopped = stops.filter("own AND hands_over IS NOT NULL").selectExpr(
            *_CASE_INTERVAL_COLUMNS, "'active'", "NULL", "-1"
        )
        totals = _sum_shares_by_interval(
            outcomes.union(members).union(stopped), ["_case_id", "status", "heir"]
        )
        plan_columns = [
            self.unit,
            CASE,
            "status",
            "heir",
            "first_dt",
            "last_dt",
            "share / _members AS part",
        ]
        return stash(
            null_safe_join(totals, cases, ["_case_id"]).selectExpr(*plan_columns)
        )

    def _stops(self, cases: DataFrame) -> DataFrame:
        """Split each case's date range into intervals for every member stopped within it, and checkpoint the result.

        ``hands_over`` is null while the member is not stopped. ``ways`` lists its successors and their weights.
        """
        case_scopes = cases.select(
            "_case_id", "_from", "_to", self.unit, F.inline(CASE)
        )
        overlaps_range = F.expr("first_dt <= _to AND last_dt >= _from")
        periods = lookup_join(
            self._periods, case_scopes, [self.unit, *_SCOPES], where=overlaps_range
        ).withColumns(
            {
                "first_dt": F.greatest("first_dt", "_from"),
                "_cut_with": F.coalesce("loop", "holder"),
            }
        )
        partition_keys = ["_case_id", "_cut_with"]
        member_keys = [
            *partition_keys,
            "holder",
            "own",
            "loop",
            "entered",
            "_to",
            "day",
        ]
        successors = F.expr(
            "collect_list(struct(heir, heir_unit, weight)) FILTER (WHERE heir IS NOT NULL)"
        )
        is_effective = F.expr("day BETWEEN first_dt AND last_dt")
        changes = (
            _with_change_dates(periods, partition_keys)
            .withColumn("day", F.expr("explode(array_union(array(_from), _days))"))
            .filter("day <= _to")
            .withColumns(
                {
                    name: F.when(is_effective, F.col(name))
                    for name in ("hands_over", "heir")
                }
            )
            .groupBy(*member_keys, "heir", "heir_unit")
            .agg(
                F.max("hands_over").alias("hands_over"),
                F.expr("coalesce(max(weight), 1D) AS weight"),
            )
            .groupBy(*member_keys)
            .agg(
                F.max("hands_over").alias("hands_over"),
                F.sort_array(successors).alias("ways"),
            )
        )
        date_bounds = {
            "first_dt": F.col("day"),
            "last_dt": F.coalesce(
                _day_before_next_boundary([*partition_keys, "holder"]), "_to"
            ),
        }
        return stash(changes.withColumns(date_bounds).drop("_cut_with", "_to", "day"))

    def _links(self, stops: DataFrame) -> DataFrame:
        """Build acyclic edges that terminate or lead ``onward``. ``label`` is the outcome if the volume goes no further."""
        transfers = _compute_direct_transfers(
            stops.filter("loop IS NULL OR size(ways) = 0")
        )
        if self._any_loop:
            transfers = transfers.unionByName(
                _compute_cycle_transfers(
                    stops.filter("loop IS NOT NULL AND size(ways) > 0")
                )
            )
        label_sql = f"""CASE
            WHEN hands_over IS NULL THEN NULL
            WHEN NOT hands_over THEN struct('{BLOCKED}' AS status, bigint(NULL) AS heir)
            WHEN rests OR unit IS NULL THEN struct('{self._rules.ended_status}' AS status, bigint(NULL) AS heir)
            ELSE struct('inherited' AS status, bigint(unit) AS heir)
        END"""
        return transfers.selectExpr(
            "_case_id AS origin",
            "first_dt",
            "last_dt",
            "own",
            "bigint(holder) AS source",
            "if(rests, NULL, bigint(member)) AS target",
            "share",
            f"{label_sql} AS label",
            "forks",
            "NOT rests AS onward",
        )


def _members(dimension: Dimension, hierarchy: DataFrame) -> DataFrame:
    """Return each leaf, as ``holder``, with its forecast id."""
    unit_column = PRODUCT.forecast_column if dimension == PRODUCT else dimension.leaf
    return (
        hierarchy.select(dimension.leaf, unit_column)
        .toDF("holder", dimension.forecast_column)
        .dropna()
    )


def _get_ancestor_scopes(
    dimension: Dimension, hierarchy: DataFrame, scope_column: str
) -> DataFrame:
    """Return each possible forecast id with an array of that node and its ancestors."""
    levels = dimension.level_columns(hierarchy)
    unit_column = dimension.forecast_column
    if dimension != PRODUCT:
        return hierarchy.select(dimension.leaf, F.array(dimension.leaf, *levels)).toDF(
            unit_column, scope_column
        )
    ancestors = hierarchy.select(
        unit_column,
        F.explode(F.array(*levels[: levels.index(unit_column) + 1])).alias(
            scope_column
        ),
    ).dropna()
    return ancestors.groupBy(unit_column).agg(
        F.sort_array(F.collect_set(scope_column)).alias(scope_column)
    )


def _get_stop_periods(life_cycle: DataFrame, rules: LifeCycleRules) -> DataFrame:
    dimension = rules.dimension
    period_type = F.lower(F.trim("period_type"))
    is_transfer = (
        F.lit(True) if rules.hand_over is None else period_type.isin(*rules.hand_over)
    )
    columns = [
        F.col(dimension.leaf).alias("holder"),
        *[
            F.col(other.node).alias(scope_column)
            for scope_column, other in zip(_SCOPES, dimension.others())
        ],
        is_transfer.alias("hands_over"),
        F.when(is_transfer, F.col(dimension.successor)).alias("heir"),
        F.when(F.col("relation_share") > 0, F.col("relation_share")).alias("weight"),
    ]
    stops = life_cycle.filter(
        F.col(dimension.leaf).isNotNull()
        & (is_transfer | period_type.isin(*rules.block))
    )
    return select_valid_intervals(stops, columns, "period_start_dt", "period_end_dt")


def _find_cycle_members(links: DataFrame, closure: DataFrame) -> DataFrame:
    """Return each ``holder`` in a multi-member cycle (``loop``), with ``entered`` set if an outside edge points to it."""
    mutually_reachable = (
        closure.filter("source <> target")
        .select("source", "target")
        .intersect(closure.select("target", "source"))
    )
    cycles = mutually_reachable.groupBy("source").agg(
        F.expr("least(source, min(target)) AS loop")
    )
    incoming_edges = null_safe_join(links, cycles.toDF("target", "loop"), ["target"])
    incoming_edges = null_safe_join(
        incoming_edges, cycles.toDF("source", "source_loop"), ["source"], "left"
    )
    by_member = incoming_edges.groupBy(F.col("target").alias("holder"), "loop")
    return by_member.agg(F.expr("any(NOT source_loop <=> loop) AS entered"))


def _with_change_dates(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_days``: the key's interval boundaries from the row's first day through the day after its last."""
    window = Window.partitionBy(*keys)
    change_dates = F.array_union(
        F.collect_set("first_dt").over(window),
        F.collect_set(F.date_add("last_dt", 1)).over(window),
    )
    dates_in_range = F.expr(
        "filter(_days, day -> day >= first_dt AND day <= date_add(last_dt, 1))"
    )
    return intervals.withColumn("_days", change_dates).withColumn(
        "_days", dates_in_range
    )


def _day_before_next_boundary(keys: Sequence[str]) -> Column:
    return F.date_sub(F.lead("day").over(Window.partitionBy(*keys).orderBy("day")), 1)


def _sum_shares_by_interval(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal intervals over which each key's total ``share`` is constant and positive.

    Each interval is summed independently, since a running total would lose small shares to floating-point rounding.
    """
    intervals = shares.groupBy(*keys, "first_dt", "last_dt").agg(
        F.sum("share").alias("share")
    )
    totals = (
        _with_change_dates(intervals, keys)
        .withColumn("day", F.explode("_days"))
        .groupBy(*keys, "day")
        .agg(F.expr("sum(share) FILTER (WHERE day <= last_dt) AS share"))
        .withColumns(
            {"first_dt": F.col("day"), "last_dt": _day_before_next_boundary(keys)}
        )
        .filter("share > 0")
    )
    # Summation order affects the last digits, so round to let intervals with equal shares merge.
    totals = totals.withColumn("_rounded", F.format_string("%.11e", "share"))
    return coalesce_intervals(
        totals, [*keys, "_rounded"], F.min("share").alias("share")
    ).drop("_rounded")


def _compute_direct_transfers(stops: DataFrame) -> DataFrame:
    """Compute the ``share`` that each ``holder`` transfers to a ``member``. ``rests`` flags volume that stays in place."""
    weighted_stops = stops.selectExpr(
        "*", f"{_array_sum_sql('ways.weight')} AS _weights", "size(ways) > 1 AS forks"
    )
    return weighted_stops.selectExpr("*", "inline_outer(ways)").selectExpr(
        *_CASE_INTERVAL_COLUMNS,
        "holder",
        "own",
        "hands_over",
        "forks",
        "heir AS member",
        "heir_unit AS unit",
        "nvl2(heir, weight / _weights, 1D) AS share",
        "coalesce(heir, holder) = holder AS rests",
    )


def _compute_cycle_transfers(stops: DataFrame) -> DataFrame:
    """Like :func:`_compute_direct_transfers`, but from each cycle entry point to an exit or an already visited member."""
    cycle_keys = [*_CASE_INTERVAL_COLUMNS, "loop"]
    members = F.expr(
        "collect_list(struct(own, holder, ways, own OR entered AS starts)) AS _stops"
    )
    cycles = (
        stops.repartition(get_shuffle_partitions(stops.sparkSession), *cycle_keys)
        .groupBy(*cycle_keys)
        .agg(members)
    )
    entry_points = "inline(filter(_stops, stop -> stop.starts))"
    return (
        cycles.selectExpr(
            *_CASE_INTERVAL_COLUMNS,
            "_stops.holder AS _leaving",
            "_stops.ways AS _ways",
            entry_points,
        )
        .selectExpr(
            *_CASE_INTERVAL_COLUMNS,
            "holder",
            "own",
            "_leaving",
            f"inline({_cycle_traversal_sql('holder')})",
        )
        .selectExpr(
            *_CASE_INTERVAL_COLUMNS,
            "holder",
            "own",
            "member",
            "unit",
            "share",
            "array_contains(_leaving, member) AS rests",
        )
        .selectExpr("*", "true AS hands_over", "true AS forks")
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (sum, number) -> sum + number)"


def _cycle_traversal_sql(origin: str) -> str:
    """Build SQL for the destinations of one member's volume: an array of ``member``, ``unit`` and ``share``.

    ``_leaving`` lists the members that transfer volume, and ``_ways`` holds the successors and weights of each.

    At every step, each active flow is split across its member's outgoing edges. Flows that meet drop unreachable members
    from their visited sets and are merged if the remaining sets are equal. This keeps reconverging branches from
    multiplying the flows, while a flow still only terminates in the cycle at a member that it has visited itself.
    """

    def build_flow(
        member: str, unit: str, share: str, visited: str, is_active: str
    ) -> str:
        return f"struct({member} AS member, {unit} AS unit, {share} AS share, {visited} AS passed, {is_active} AS moves)"

    def has_successors(member: str) -> str:
        return f"coalesce(array_contains(_leaving, {member}), false)"

    def get_successors(member: str) -> str:
        return f"_ways[array_position(_leaving, {member}) - 1]"

    def bind(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    empty_array = "CAST(array() AS array<bigint>)"
    successors = get_successors("old.member")
    visited = "array_append(old.passed, old.member)"
    share = f"old.share * way.weight / {_array_sum_sql(f'{successors}.weight')}"
    is_active = (
        f"{has_successors('way.heir')} AND NOT array_contains({visited}, way.heir)"
    )
    split_flows = f"transform({successors}, way -> {build_flow('way.heir', 'way.heir_unit', share, visited, is_active)})"
    next_flows = (
        f"flatten(transform(parcels, old -> if(old.moves, {split_flows}, array(old))))"
    )

    # The breadth-first search stops at visited members, as the flow would.
    discovered = f"array_except(flatten(transform(search.edge, node -> {get_successors('node')}.heir)), search.seen)"
    frontier = "array_except(array_intersect(found, _leaving), one.passed)"
    search_step = bind(
        "found",
        discovered,
        f"struct(concat(search.seen, found) AS seen, {frontier} AS edge)",
    )
    initial_search = f"struct({empty_array} AS seen, array(one.member) AS edge)"
    reachable = f"aggregate(_leaving, {initial_search}, (search, _) -> if(size(search.edge) = 0, search, {search_step})).seen"
    pruned_visited = f"if(one.moves, sort_array(array_intersect(one.passed, {reachable})), {empty_array})"
    merge_key = f"struct(one.member AS member, one.unit AS unit, {pruned_visited} AS passed, one.moves AS moves)"
    sorted_flows = f"sort_array(transform(new, one -> struct({merge_key} AS kind, one.share AS share)))"

    group_starts = "filter(sequence(0, size(met) - 1), place -> NOT met[place].kind <=> get(met, place - 1).kind)"
    group = "slice(met, place + 1, coalesce(get(firsts, run + 1), size(met)) - place)"
    key = "met[place].kind"
    group_flow = build_flow(
        f"{key}.member",
        f"{key}.unit",
        _array_sum_sql(f"{group}.share"),
        f"{key}.passed",
        f"{key}.moves",
    )
    merged_flows = bind(
        "met",
        sorted_flows,
        bind(
            "firsts", group_starts, f"transform(firsts, (place, run) -> {group_flow})"
        ),
    )
    step = bind(
        "new",
        next_flows,
        f"if(size(array_distinct(new.member)) = size(new), new, {merged_flows})",
    )

    initial_flow = build_flow(
        f"bigint({origin})", "bigint(NULL)", "1D", empty_array, has_successors(origin)
    )
    # No flow leaves a member twice, which bounds the number of steps.
    has_active = "array_contains(parcels.moves, true)"
    return f"aggregate(_leaving, array({initial_flow}), (parcels, _) -> if({has_active}, {step}, parcels))"
