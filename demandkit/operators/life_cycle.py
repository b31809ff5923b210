"""Stages that adjust a split forecast for the life cycles of products, locations, customers and channels.

Each stage transforms forecast rows while preserving total volume: it splits rows on the dates where a change occurs and
records each segment's status in ``life_cycle``. :func:`filter_deliverable` then keeps the volume that can still be sold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import run_concurrently, stash, tidies_up
from demandkit.functions.text_dates import parse_stamp, null_if_open_ended
from demandkit.model import (
    CHANNEL,
    CUSTOMER,
    DIMENSIONS,
    FORECAST_IDS,
    FORECAST_MEASURES,
    LOCATION,
    Dimension,
)
from demandkit.operators.frames import explode_cases
from demandkit.operators.handovers import (
    CASE,
    CUSTOMER_RULES,
    EXPOSED,
    LOCATION_RULES,
    PRODUCT_RULES,
    LifeCycleTransitions,
    LifeCycleRules,
)
from demandkit.operators.joins import lookup_join
from demandkit.operators.splitting import (
    END,
    PIECE_END,
    PIECE_START,
    START,
    allocate_by_days,
    has_valid_interval,
)

Stage = Callable[[DataFrame], DataFrame]

STATUS = "life_cycle"
DELIVERABLE_STATUSES = ("active", "inherited")

# Marks a row that represents an entire series. Instead of volumes, it records each allocation applied to it.
# An allocation's start or end is null when unchanged, which is the common case and needs almost no storage.
_SERIES_FLAG = "_whole_series"
_ALLOCATION_PREFIXES = ("_cut_share", "_cut_start", "_cut_end")


@dataclass(frozen=True)
class LifeCycle:
    """The product, location and customer stages of a forecast job. Omitted stages are skipped.

    Standard stages depend only on a row's IDs and dates. If all stages are standard, they run on one row per series and
    the result is joined back to the forecast once.
    """

    product: Stage | None = None
    location: Stage | None = None
    customer: Stage | None = None

    @classmethod
    def from_tables(
        cls, tables: Mapping[str, DataFrame], forecast: DataFrame | None = None
    ) -> LifeCycle:
        """Build the standard stages from the four hierarchies, ``product_life`` and any other life-cycle tables.

        The location and customer stages first transfer volume to successors, then withhold any that falls outside the
        resulting member's open and close dates. The customer stage also checks the sales channel's dates. If the source
        ``forecast`` is provided, later stages use it to detect hot keys, which avoids recomputing earlier stages.
        """
        hierarchies = {dimension: tables[dimension.table] for dimension in DIMENSIONS}

        def build_transitions(rules: LifeCycleRules) -> LifeCycleTransitions | None:
            name = rules.dimension.life_table
            return (
                LifeCycleTransitions(tables[name], rules, hierarchies)
                if rules == PRODUCT_RULES or name in tables
                else None
            )

        def build_stage(
            transitions: LifeCycleTransitions | None, *dimensions: Dimension
        ) -> Stage:
            return _StandardStage(
                transitions,
                {dimension: hierarchies[dimension] for dimension in dimensions},
                forecast,
            )

        spark = hierarchies[LOCATION].sparkSession
        products, locations, customers = run_concurrently(
            spark, build_transitions, [PRODUCT_RULES, LOCATION_RULES, CUSTOMER_RULES]
        )
        return cls(
            build_stage(products),
            build_stage(locations, LOCATION),
            build_stage(customers, CUSTOMER, CHANNEL),
        )

    @property
    def stages(self) -> list[Stage]:
        """The configured stages, in execution order."""
        return [
            stage
            for stage in (self.product, self.location, self.customer)
            if stage is not None
        ]

    def apply(self, pieces: DataFrame) -> DataFrame:
        """Apply the stages to the split forecast. At most two copies are materialized at a time, and one remains afterwards."""
        all_standard = self.stages and all(
            isinstance(stage, _StandardStage) for stage in self.stages
        )
        return (
            _apply_stages_by_series
            if all_standard and STATUS not in pieces.columns
            else _apply_stages
        )(self.stages, pieces)


@dataclass(frozen=True)
class _StandardStage:
    """A stage that applies a dimension's transitions, if any, then the open and close dates of the given hierarchies."""

    handovers: LifeCycleTransitions | None
    opening: Mapping[Dimension, DataFrame]
    keyed_like: DataFrame | None

    def __call__(self, pieces: DataFrame) -> DataFrame:
        pieces = (
            hand_over(pieces, self.handovers, self.keyed_like)
            if self.handovers
            else pieces
        )
        for dimension, hierarchy in self.opening.items():
            pieces = withhold_closed_days(pieces, dimension, hierarchy, self.keyed_like)
        return pieces


def _apply_stages_by_series(stages: Sequence[Stage], pieces: DataFrame) -> DataFrame:
    """Run the stages on each series' overall date range, then apply the resulting allocations to its forecast rows."""
    pieces = pieces.filter(has_valid_interval())
    series_ranges = pieces.groupBy(*FORECAST_IDS).agg(
        F.min(START).alias(START), F.max(END).alias(END)
    )
    allocations = _apply_stages(
        stages, series_ranges.withColumn(_SERIES_FLAG, F.lit(True))
    ).drop(_SERIES_FLAG, START, END)

    new_id_cols = {
        name: f"_new_{name}"
        for name in FORECAST_IDS
        if f"source_{name}" in allocations.columns
    }
    allocations = allocations.withColumnsRenamed(new_id_cols).withColumnsRenamed(
        {f"source_{name}": name for name in new_id_cols}
    )
    allocation_cols = [
        _allocation_columns(i) for i in range(_count_allocations(allocations))
    ]
    _, start_cols, end_cols = zip(*allocation_cols)
    segments = lookup_join(
        pieces,
        allocations,
        FORECAST_IDS,
        where=F.greatest(START, *start_cols) <= F.least(END, *end_cols),
    )
    # Apply allocations one at a time so that rounding matches running each row through the stages directly.
    for share_col, start_col, end_col in allocation_cols:
        bounds = {
            PIECE_START: F.greatest(START, start_col),
            PIECE_END: F.least(END, end_col),
        }
        segments = _allocate(segments.withColumns(bounds), F.col(share_col)).drop(
            share_col, start_col, end_col
        )
    ids = {f"source_{name}": F.col(name) for name in new_id_cols} | {
        name: F.col(new_col) for name, new_col in new_id_cols.items()
    }
    return segments.withColumns(ids).drop(*new_id_cols.values())


def _allocate(segments: DataFrame, share: Column) -> DataFrame:
    """Scale each segment's volume by ``share`` and prorate it by days. For series-level rows, record the allocation instead."""
    if _SERIES_FLAG not in segments.columns:
        return allocate_by_days(
            segments.withColumns(
                {measure: F.col(measure) * share for measure in FORECAST_MEASURES}
            )
        )
    allocation = zip(
        _allocation_columns(_count_allocations(segments)),
        (share, F.nullif(PIECE_START, START), F.nullif(PIECE_END, END)),
    )
    return allocate_by_days(segments.withColumns(dict(allocation)), measures=())


def _count_allocations(series: DataFrame) -> int:
    return sum(name.startswith(_ALLOCATION_PREFIXES) for name in series.columns) // len(
        _ALLOCATION_PREFIXES
    )


def _allocation_columns(index: int) -> list[str]:
    return [f"{prefix}{index}" for prefix in _ALLOCATION_PREFIXES]


@tidies_up
def _apply_stages(stages: Sequence[Stage], pieces: DataFrame) -> DataFrame:
    return (
        _apply_stages(stages[:-1], pieces).transform(stages[-1]) if stages else pieces
    )


def get_open_close_dates(dimension: Dimension, hierarchy: DataFrame) -> DataFrame:
    """Return ``open_dt`` and ``close_dt`` per leaf. Missing, unparseable or open-ended dates are null, meaning unbounded."""
    types = dict(hierarchy.select("open_dttm", "close_dttm").dtypes)
    open_date, close_date = (
        F.to_date(parse_stamp(name) if dtype == "string" else name)
        for name, dtype in types.items()
    )
    return hierarchy.select(
        dimension.leaf,
        open_date.alias("open_dt"),
        null_if_open_ended(close_date).alias("close_dt"),
    )


def _status(pieces: DataFrame) -> Column:
    return F.col(STATUS) if STATUS in pieces.columns else F.lit("active")


def filter_deliverable(pieces: DataFrame) -> DataFrame:
    """Return the rows that no stage has withheld."""
    return pieces.filter(_status(pieces).isin(*DELIVERABLE_STATUSES))


def withhold_closed_days(
    pieces: DataFrame,
    dimension: Dimension,
    hierarchy: DataFrame,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Split the days before a member opens and after it closes into separate rows with status ``{dimension}_closed``."""
    open_close_dates = get_open_close_dates(dimension, hierarchy).withColumnRenamed(
        dimension.leaf, dimension.forecast_column
    )
    pieces = pieces.withColumn(STATUS, _status(pieces))
    is_deliverable = F.col(STATUS).isin(*DELIVERABLE_STATUSES)
    joined = lookup_join(
        pieces,
        open_close_dates,
        [dimension.forecast_column],
        "left",
        is_deliverable,
        keyed_like,
    )

    first_open_day = F.greatest(START, "open_dt")
    last_open_day = F.least(END, "close_dt")
    cases = [
        {
            PIECE_START: F.col(START),
            PIECE_END: F.least(END, F.date_sub(first_open_day, 1)),
            "_open": False,
        },
        {PIECE_START: first_open_day, PIECE_END: last_open_day, "_open": True},
        {
            PIECE_START: F.greatest(first_open_day, F.date_add(last_open_day, 1)),
            PIECE_END: F.col(END),
            "_open": False,
        },
    ]
    segments = joined.select(*pieces.columns, explode_cases(cases))
    labelled = segments.withColumn(
        STATUS,
        F.when(F.col("_open"), F.col(STATUS)).otherwise(f"{dimension.name}_closed"),
    )
    return _allocate(
        labelled.filter(f"{PIECE_START} <= {PIECE_END}").drop("_open"), F.lit(1)
    )


def hand_over(
    pieces: DataFrame,
    transitions: LifeCycleTransitions,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Withhold the volume of one dimension's inactive members, or transfer it to their successors.

    See ``operators.handovers`` for the rules. Each row's original ID is preserved in a column prefixed with ``source_``.
    Rows that no life-cycle period can affect bypass the case and plan lookups.
    """
    is_deliverable = _status(pieces).isin(*DELIVERABLE_STATUSES)
    id_col = transitions.unit
    flagged = stash(transitions.mark_exposed(pieces, is_deliverable, keyed_like))
    affected = flagged.filter(EXPOSED)
    unaffected = flagged.filter(f"NOT {EXPOSED}")
    series = transitions.series_cases(affected)
    renames = {
        "first_dt": "_first",
        "last_dt": "_last",
        "status": "_status",
        "heir": "_heir",
        "part": "_part",
    }
    plan = transitions.volume_plan(series).withColumnsRenamed(renames)
    with_case = lookup_join(affected, series.drop(START, END), FORECAST_IDS, "left")
    with_plan = lookup_join(
        with_case,
        plan,
        [id_col, CASE],
        "left",
        F.expr(f"_first <= {END} AND _last >= {START}"),
        series,
    )
    updates = {
        PIECE_START: F.greatest(START, "_first"),
        PIECE_END: F.least(END, "_last"),
        STATUS: F.coalesce(F.nullif("_status", F.lit("active")), _status(pieces)),
        f"source_{id_col}": F.col(id_col),
        id_col: F.coalesce("_heir", id_col),
    }
    segments = with_plan.unionByName(unaffected, allowMissingColumns=True).withColumns(
        updates
    )
    return _allocate(segments, F.expr("coalesce(_part, 1)")).drop(
        CASE, EXPOSED, *renames.values()
    )
