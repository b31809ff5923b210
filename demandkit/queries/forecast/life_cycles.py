"""Life-cycle queries: product replacements, blocks and closures, and their effect on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.execution import spread, tidies_up
from demandkit.functions.periods import MONDAY_WEEKS, period_start
from demandkit.model import DIMENSIONS, FORECAST_MEASURES, LIFECYCLE_DIMENSIONS
from demandkit.operators import succession
from demandkit.operators.life_audit import audit_life_cycles
from demandkit.operators.life_cycle import STATUS, LifeCycle, filter_deliverable
from demandkit.operators.splitting import START, disaccumulate, has_valid_interval
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "life_cycle_audit",
    "life_cycle_stages",
    "life_cycle_bridge",
    "final_successors",
    "successor_cycles",
    "successor_demand_transfer",
]


@tidies_up
def _build_adjusted_pieces(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Apply the life-cycle stages to the forecast, then split it at the given time level.

    Both steps prorate volume by days, so either order works. Applying the stages first processes fewer rows.
    """
    source = Warehouse(spark, data_dir)
    forecast = source.tables(
        "forecast", "product_life", *[dimension.table for dimension in DIMENSIONS]
    )["forecast"]
    stages = LifeCycle.from_tables(source, forecast)
    return disaccumulate(
        stages.apply(spread(forecast.filter(has_valid_interval()))), level
    )


def life_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find life-cycle rows with unknown IDs, invalid periods or shares, or conflicting active and retired statuses."""
    source = Warehouse(spark, data_dir)
    life_cycle_tables = source.tables(
        *[dimension.life_table for dimension in LIFECYCLE_DIMENSIONS]
    )
    return audit_life_cycles(
        dict(zip(LIFECYCLE_DIMENSIONS, life_cycle_tables.values())),
        source.hierarchies(),
    )


def life_cycle_stages(
    spark: SparkSession, data_dir: str, level: str = MONDAY_WEEKS
) -> DataFrame:
    """Return the split forecast with successor transfers applied, excluding blocked products and closed days.

    ``life_cycle`` is ``active``, or ``inherited`` from the product group, location or customer in the ``source_`` IDs.
    """
    return filter_deliverable(_build_adjusted_pieces(spark, data_dir, level))


def life_cycle_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all forecast volume by month and life-cycle status: active, inherited or the reason for exclusion."""
    grouped = _build_adjusted_pieces(spark, data_dir, "M").groupBy(
        period_start(START, "M").alias("month_start"), STATUS
    )
    return grouped.agg(
        *[F.sum(measure).alias(measure) for measure in FORECAST_MEASURES]
    )


def final_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replacement chains to map each retired product to its final successors."""
    return succession.final_successors(Warehouse(spark, data_dir)["product_life"])


def successor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are their own successor, directly or transitively."""
    return succession.successor_cycles(Warehouse(spark, data_dir)["product_life"])


def successor_demand_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate sales of replaced products along their successor chains by relation share, preserving the total."""
    return succession.transfer_demand(
        *Warehouse(spark, data_dir).tables("product_life", "sell_out").values()
    )
