"""Tests for life-cycle stages, compared with a Python reference model evaluated per member and day."""

import datetime as dt
from collections import defaultdict
from functools import cache, partial

import pytest

from demandkit.execution import stash
from demandkit.model import (
    CUSTOMER,
    DIMENSIONS,
    FORECAST_IDS,
    LIFECYCLE_DIMENSIONS,
    LOCATION,
    MARKET_DIMENSIONS,
    PRODUCT,
)
from demandkit.operators.handovers import PRODUCT_RULES, LifeCycleTransitions
from demandkit.operators.life_cycle import hand_over, withhold_closed_days
from demandkit.queries.catalogue import equivalent_sql
from demandkit.queries.forecast.life_cycles import life_cycle_bridge, life_cycle_stages
from demandkit.queries.forecast.splits import disaccumulate
from demandkit.sources import schemas
from tests.comparison import open_duckdb

ENDED_STATUSES = {
    PRODUCT: "discontinued",
    LOCATION: "location_closed",
    CUSTOMER: "customer_closed",
}
SELLABLE_STATUSES = ("active", "inherited")


class DailyReferenceModel:
    def __init__(self, data_dir: str) -> None:
        connection = open_duckdb(data_dir)

        def fetch_rows(sql):
            return connection.sql(sql).to_arrow_table().to_pylist()

        self.days = [
            row
            for row in fetch_rows(equivalent_sql("forecast_days"))
            if row["hybrid_forecast_value"]
        ]
        self.rules = defaultdict(list)
        for dim in LIFECYCLE_DIMENSIONS:
            for rule in fetch_rows(
                f"FROM {dim.life_table} WHERE period_start_dt IS NOT NULL"
            ):
                self.rules[dim, rule[dim.leaf]].append(rule)
        self.members = {
            (row["dimension"], row["member_id"]): row
            for row in fetch_rows(equivalent_sql("load_dimensions"))
        }
        self.units = defaultdict(dict)
        self.ancestors = defaultdict(list)
        for dim in DIMENSIONS:
            for row in fetch_rows(f"FROM {dim.table}"):
                if (
                    unit := row["product_lvl_id6" if dim == PRODUCT else dim.leaf]
                ) is not None:
                    self.units[dim][row[dim.leaf]] = unit
                    self.ancestors[dim, unit] += [
                        row.get(f"{dim.node}{level}") for level in range(1, 7)
                    ]
        self.fates = cache(self._fates)

    def stops(self, dimension, member, series, day):
        """Return the transition rules in effect and whether any blocking rule applies."""
        rules_by_type = defaultdict(list)
        for rule in self.rules[dimension, member]:
            is_effective = (
                rule["period_start_dt"] <= day <= (rule["period_end_dt"] or dt.date.max)
            )
            scopes = (
                (rule.get(dim.node), [None, unit, *self.ancestors[dim, unit]])
                for dim, unit in zip(DIMENSIONS, series)
            )
            if is_effective and all(
                scope in matching_scopes for scope, matching_scopes in scopes
            ):
                period_type = (rule["period_type"] or "").strip().lower()
                rules_by_type[
                    "end-of-life" if dimension == LOCATION else period_type
                ].append(rule)
        return rules_by_type["end-of-life"] + rules_by_type["blocked"] * (
            dimension == CUSTOMER
        ), bool(rules_by_type["blocked"])

    def follow(self, dimension, member, series, day, visited=()):
        transition_rules, is_blocked = self.stops(dimension, member, series, day)
        shares = defaultdict(list)
        for rule in transition_rules:
            shares[rule[dimension.successor]].append(
                max(rule["relation_share"] or 0, 0)
            )
        weights = {
            successor: max(values) or 1
            for successor, values in shares.items()
            if successor is not None
        }
        if weights and member not in visited:
            for successor, weight in weights.items():
                for status, target, share in self.follow(
                    dimension, successor, series, day, (*visited, member)
                ):
                    yield status, target, share * weight / sum(weights.values())
        elif transition_rules or member not in self.units[dimension]:
            yield ENDED_STATUSES[dimension], None, 1
        elif is_blocked or not visited:
            yield "blocked" if is_blocked else None, None, 1
        else:
            yield "inherited", self.units[dimension][member], 1

    def _fates(self, dimension, series, day):
        index = DIMENSIONS.index(dimension)
        members = [
            member
            for member, unit in self.units[dimension].items()
            if unit == series[index]
        ]
        return [
            (
                status,
                (
                    series
                    if target is None
                    else (*series[:index], target, *series[index + 1 :])
                ),
                share / len(members),
            )
            for member in members
            for status, target, share in self.follow(dimension, member, series, day)
        ] or [(None, series, 1)]

    def stages(self, series, day, status="active", index=0):
        if status not in SELLABLE_STATUSES or index == len(DIMENSIONS):
            yield status, series, 1
            return
        dimension = DIMENSIONS[index]
        for new_status, target, share in self.fates(dimension, series, day):
            member = (
                self.members.get((dimension.name, target[index]), {})
                if dimension in MARKET_DIMENSIONS
                else {}
            )
            open_ts = member.get("open_dttm") or dt.datetime.min
            close_ts = member.get("close_dttm") or dt.datetime.max
            if (
                new_status or status
            ) in SELLABLE_STATUSES and not open_ts.date() <= day <= close_ts.date():
                new_status = f"{dimension.name}_closed"
            for final_status, final_series, subshare in self.stages(
                target, day, new_status or status, index + 1
            ):
                yield final_status, final_series, share * subshare

    def volumes(self):
        """Return hybrid forecast volume by day, status, the four target IDs and the three source IDs."""
        totals = defaultdict(float)
        for row in self.days:
            source = tuple(row[name] for name in FORECAST_IDS)
            for status, target, share in self.stages(source, row["day"]):
                totals[row["day"], status, *target, *source[:3]] += (
                    row["hybrid_forecast_value"] / row["days"] * share
                )
        return totals


@pytest.fixture(scope="module")
def expected(sample_dir, messy_dir):
    return {
        data_dir: DailyReferenceModel(data_dir).volumes()
        for data_dir in (sample_dir, messy_dir)
    }


def daily_volumes(adjusted_df):
    totals = defaultdict(float)
    for row in adjusted_df.filter("hybrid_forecast_value <> 0").collect():
        num_days = (row.period_end_dt - row.period_dt).days + 1
        source_ids = [row[f"source_{name}"] for name in FORECAST_IDS[:3]]
        key = row.life_cycle, *[row[name] for name in FORECAST_IDS], *source_ids
        for offset in range(num_days):
            totals[row.period_dt + dt.timedelta(offset), *key] += (
                row.hybrid_forecast_value / num_days
            )
    return totals


@pytest.mark.parametrize(
    "job",
    [life_cycle_stages, partial(disaccumulate, life_cycles=True)],
    ids=["lazy", "stored"],
)
def test_sellable_forecast_matches_daily_reference_model(
    spark, messy_dir, expected, job
):
    sellable = {
        key: volume
        for key, volume in expected[messy_dir].items()
        if key[1] in ("active", "inherited")
    }
    assert {"inherited", "blocked", "discontinued"} < {
        key[1] for key in expected[messy_dir]
    }
    assert all(
        any(key[2 + index] != key[6 + index] for key in sellable) for index in range(3)
    )
    assert daily_volumes(job(spark, messy_dir)) == pytest.approx(sellable, abs=1e-7)


def test_bridge_accounts_for_all_volume(spark, sample_dir, expected):
    monthly = defaultdict(float)
    for (day, status, *_), volume in expected[sample_dir].items():
        monthly[day.replace(day=1), status] += volume
    bridge = (
        life_cycle_bridge(spark, sample_dir)
        .filter("hybrid_forecast_value <> 0")
        .collect()
    )
    assert {
        (row.month_start, row.life_cycle): row.hybrid_forecast_value for row in bridge
    } == pytest.approx(monthly)


def january(day):
    return dt.date(2024, 1, day)


@pytest.fixture
def fate_of_a_week(table):
    """Return a function that applies life-cycle periods to a one-week forecast.

    Product 1 has seven units in the first week of 2024. Product n belongs to group 10 * n.
    """

    def apply_periods(*periods):
        hierarchies = {
            dim: table(f"{dim.leaf} bigint, {dim.node}1 bigint", (1, 100))
            for dim in MARKET_DIMENSIONS
        }
        hierarchies[PRODUCT] = table(
            "product_id bigint, product_lvl_id6 bigint",
            *[(n, 10 * n) for n in range(1, 200)],
        )
        transitions = LifeCycleTransitions(
            table(schemas.life_cycle_schema(PRODUCT), *periods),
            PRODUCT_RULES,
            hierarchies,
        )
        forecast_df = table(
            schemas.FORECAST,
            (10, 1, 1, 1, january(1), january(7), "s", 7.0, 0, "new", 7.0, 7.0),
        )
        adjusted_df = hand_over(forecast_df, transitions)
        segments_df = adjusted_df.selectExpr(
            "day(period_dt)", "life_cycle", "product_lvl_id6", "vf_forecast_value"
        )
        return sorted(segments_df.collect())

    return apply_periods


def test_successor_inherits_volume_until_its_own_end_of_life(fate_of_a_week):
    assert fate_of_a_week(
        (1, 100, None, None, january(3), None, 2, 0.5, "End-of-life"),
        (1, 999, None, None, january(3), None, 4, 0.5, "End-of-life"),
        (2, None, None, None, january(6), None, 3, 1.0, "End-of-life"),
        (3, None, 1, None, january(7), january(7), None, None, "Blocked"),
    ) == [
        (1, "active", 10, 2),
        (3, "inherited", 20, 3),
        (6, "inherited", 30, 1),
        (7, "blocked", 10, 1),
    ]


@pytest.mark.parametrize(
    ("scope", "start"), [(None, dt.date(2030, 1, 1)), (999, dt.date(2023, 9, 1))]
)
def test_downstream_transition_respects_its_start_date_and_scope(
    fate_of_a_week, scope, start
):
    assert fate_of_a_week(
        (1, None, None, None, dt.date(2023, 1, 1), None, 2, 1.0, "End-of-life"),
        (2, None, None, None, dt.date(2023, 6, 1), None, 3, 1.0, "End-of-life"),
        (3, scope, None, None, start, None, 4, 1.0, "End-of-life"),
    ) == [(1, "inherited", 30, 7)]


def test_converging_paths_are_merged_and_cyclic_share_is_discontinued(fate_of_a_week):
    diamond_edges = [
        (n + a, n + b)
        for n in range(1, 121, 3)
        for a, b in [(0, 1), (0, 2), (1, 3), (2, 3)]
    ]
    edges = [*diamond_edges, (121, 1), (121, 122)]
    periods = [
        (src, None, None, None, january(1), None, dst, None, "End-of-life")
        for src, dst in edges
    ]
    assert fate_of_a_week(*periods) == [
        (1, "discontinued", 10, 3.5),
        (1, "inherited", 1220, 3.5),
    ]


def test_cycles_are_detected_per_path(fate_of_a_week):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 2), (2, 5)]
    periods = [
        (src, None, None, None, january(1), None, dst, None, "End-of-life")
        for src, dst in edges
    ]
    assert fate_of_a_week(*periods) == [
        (1, "discontinued", 10, 3.5),
        (1, "inherited", 50, 3.5),
    ]


def test_volume_propagates_through_consecutive_cycles(fate_of_a_week):
    edges = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 3), (4, 5), (5, 5), (5, 6)]
    periods = [
        (src, None, None, None, january(1), None, dst, None, "End-of-life")
        for src, dst in edges
    ]
    assert fate_of_a_week(*periods) == [
        (1, "discontinued", 10, 6.125),
        (1, "inherited", 60, 0.875),
    ]


def test_materialized_row_size_does_not_grow_with_product_group(table, monkeypatch):
    row_sizes = []

    def stash_and_measure(df):
        materialized_df = stash(df)
        row_sizes.extend(len(str(row)) for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr("demandkit.operators.handovers.stash", stash_and_measure)
    group = range(1, 201)
    hierarchies = {
        dim: table(f"{dim.leaf} bigint, {dim.node}1 bigint", (1, 100))
        for dim in MARKET_DIMENSIONS
    }
    products = [*[(n, 10) for n in group], (300, 20), (301, 30)]
    hierarchies[PRODUCT] = table("product_id bigint, product_lvl_id6 bigint", *products)
    periods = [
        (
            n,
            1000 + n if n % 2 else 100,
            None,
            None,
            january(1),
            None,
            300,
            None,
            "End-of-life",
        )
        for n in group
    ]
    periods.append((300, None, None, None, january(5), None, 301, None, "End-of-life"))
    transitions = LifeCycleTransitions(
        table(schemas.life_cycle_schema(PRODUCT), *periods), PRODUCT_RULES, hierarchies
    )
    forecast_df = table(
        schemas.FORECAST,
        (10, 1, 1, 1, january(1), january(7), "s", 7.0, 0, "new", 7.0, 7.0),
    )
    adjusted_df = hand_over(forecast_df, transitions)
    segments_df = adjusted_df.selectExpr(
        "day(period_dt)", "life_cycle", "product_lvl_id6", "vf_forecast_value"
    )
    assert sorted(segments_df.collect()) == [
        (1, "active", 10, 3.5),
        (1, "inherited", 20, 2),
        (5, "inherited", 30, 1.5),
    ]
    assert max(row_sizes) < 1000


def test_long_successor_chain_preserves_transition_and_branch_dates(fate_of_a_week):
    starts = {10: 2, 30: 3, 50: 4}
    chain = [
        (
            n,
            None,
            None,
            None,
            january(starts.get(n, 1)),
            None,
            n + 1,
            None,
            "End-of-life",
        )
        for n in range(1, 60)
    ]
    assert fate_of_a_week(
        *chain,
        (20, None, None, None, january(5), january(6), 999, None, "End-of-life"),
        (999, None, None, None, january(6), None, None, None, "Blocked"),
        (60, None, None, None, january(7), None, None, None, "Blocked"),
    ) == [
        (1, "inherited", 100, 1),
        (2, "inherited", 300, 1),
        (3, "inherited", 500, 1),
        (4, "inherited", 600, 1),
        (5, "discontinued", 10, 1),
        (5, "inherited", 600, 1),
        (7, "blocked", 10, 1),
    ]


@pytest.fixture
def stored_for_a_group(table, monkeypatch):
    """Return a function that applies life-cycle periods to forecasts for products 1 to 64.

    The function returns the volume by status and the row count of the largest materialized table.
    """
    row_counts = []

    def stash_and_count(df):
        materialized_df = stash(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def apply_periods(periods, forecasts):
        hierarchies = {
            dim: table(f"{dim.leaf} bigint, {dim.node}1 bigint", (1, 100))
            for dim in MARKET_DIMENSIONS
        }
        products = [*[(n, 10) for n in range(1, 65)], (300, 20)]
        hierarchies[PRODUCT] = table(
            "product_id bigint, product_lvl_id6 bigint", *products
        )
        transitions = LifeCycleTransitions(
            table(schemas.life_cycle_schema(PRODUCT), *periods),
            PRODUCT_RULES,
            hierarchies,
        )
        adjusted_df = hand_over(table(schemas.FORECAST, *forecasts), transitions)
        return dict(
            adjusted_df.groupBy("life_cycle").sum("vf_forecast_value").collect()
        ), max(row_counts)

    monkeypatch.setattr("demandkit.operators.handovers.stash", stash_and_count)
    return apply_periods


def test_member_is_not_rematerialized_for_each_end_of_life_in_its_group(
    stored_for_a_group,
):
    days = [january(1) + dt.timedelta(offset) for offset in range(64)]
    periods = [
        (n, None, None, None, day, None, 300, None, "End-of-life")
        for n, day in enumerate(days, start=1)
    ]
    volumes, max_rows = stored_for_a_group(
        periods, [(10, 1, 1, 1, days[0], days[-1], "s", 64.0, 0, "new", 0.0, 0.0)]
    )
    assert volumes == {"active": 31.5, "inherited": 32.5}
    assert max_rows <= 2 * len(periods)


def test_series_ending_before_any_rule_starts_are_not_materialized(stored_for_a_group):
    early_rows = [
        (10, location, 1, 1, january(1), january(7), "s", 1.0, 0, "new", 0.0, 0.0)
        for location in range(2, 102)
    ]
    late_row = 10, 1, 1, 1, january(8), january(8), "s", 64.0, 0, "new", 0.0, 0.0
    blocked_period = 1, None, None, None, january(8), None, None, None, "Blocked"
    volumes, max_rows = stored_for_a_group([blocked_period], [*early_rows, late_row])
    assert volumes == {"active": 163, "blocked": 1}
    assert max_rows <= 2


@pytest.fixture
def long_series_dir(table, tmp_path):
    """Write a dataset with ten forecasts of 2 units for each day of January and return its directory.

    One of the group's two products transitions to a successor on January 11.
    """
    daily_rows = [
        (10, 1, 1, 1, january(day), january(day), "s", 2.0, 0, "new", 2.0, 2.0)
        for day in range(1, 32)
    ]
    period = 1, None, None, None, january(11), None, 3, None, "End-of-life"
    tables = {
        "forecast": table(schemas.FORECAST, *daily_rows * 10),
        "product_life": table(schemas.life_cycle_schema(PRODUCT), period),
        "product_dim": table(
            "product_id bigint, product_lvl_id6 bigint", (1, 10), (2, 10), (3, 20)
        ),
    }
    for dim in MARKET_DIMENSIONS:
        member = 1, None, "20JAN2024:00:00:00" if dim == LOCATION else None
        tables[dim.table] = table(
            f"{dim.leaf} bigint, open_dttm string, close_dttm string", member
        )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def stored_between_stages(monkeypatch):
    """Record the row count of each table materialized by a life-cycle stage."""
    row_counts = []

    def stash_and_count(df):
        materialized_df = stash(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("demandkit.operators.life_cycle.stash", stash_and_count)
    return row_counts


def test_stages_materialize_one_row_per_series(
    spark, long_series_dir, stored_between_stages
):
    segments_df = life_cycle_stages(spark, long_series_dir)
    counts_df = segments_df.groupBy(
        "life_cycle",
        "source_product_lvl_id6",
        "product_lvl_id6",
        "hybrid_forecast_value",
    ).count()
    assert sorted(counts_df.collect()) == [
        ("active", 10, 10, 1, 100),
        ("active", 10, 10, 2, 100),
        ("inherited", 10, 20, 1, 100),
    ]
    assert stored_between_stages == [1]


def test_bridge_computes_withheld_volume_from_one_row_per_series(
    spark, long_series_dir, stored_between_stages
):
    bridge_df = life_cycle_bridge(spark, long_series_dir).select(
        "month_start", "life_cycle", "hybrid_forecast_value"
    )
    assert sorted(bridge_df.collect()) == [
        (january(1), "active", 300),
        (january(1), "inherited", 100),
        (january(1), "location_closed", 220),
    ]
    assert stored_between_stages == [1]


def test_week_is_split_at_opening_and_closing_dates(table):
    week_bounds = dt.date(2024, 1, 1), dt.date(2024, 1, 7)
    forecast_rows = [
        (1, location, 1, 1, *week_bounds, "s", 7.0, 0, "new", 7.0, 7.0)
        for location in (1, 2, 3)
    ]
    locations_df = table(
        "location_id bigint, open_dttm string, close_dttm string",
        (1, "03JAN2024:23:00:00", "06JAN2024:01:00:00"),
        (2, "05JAN2024:00:00:00", "02JAN2024:00:00:00"),
    )
    adjusted_df = withhold_closed_days(
        table(schemas.FORECAST, *forecast_rows), LOCATION, locations_df
    )
    segments_df = adjusted_df.selectExpr(
        "location_lvl_id8", "day(period_dt)", "life_cycle", "vf_forecast_value"
    )
    assert sorted(segments_df.collect()) == [
        (1, 1, "location_closed", 2),
        (1, 3, "active", 4),
        (1, 7, "location_closed", 1),
        (2, 1, "location_closed", 4),
        (2, 5, "location_closed", 3),
        (3, 1, "active", 7),
    ]
