"""Jobs that split a forecast to a target time level, validate it and then publish it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.execution import spread, stash
from demandkit.functions.columns import require_columns
from demandkit.functions.text_dates import cast_date_columns
from demandkit.model import Dimension
from demandkit.operators.frames import union_by_name
from demandkit.operators.life_cycle import LifeCycle, filter_deliverable
from demandkit.operators.reconciliation import SplitCounts, SplitError, validate_split
from demandkit.operators.screening import PUBLISHED, classify_forecast_rows
from demandkit.operators.splitting import END, START, disaccumulate, has_valid_interval
from demandkit.sources import schemas
from demandkit.sources.versions import VersionedTable
from demandkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST_OUTPUT = "acc_agg_hybrid_forecast"
FORECAST_QUARANTINE = "forecast_quarantine"


@dataclass(frozen=True)
class Delivery:
    """The published forecast and its input, output and dropped row counts."""

    forecast: DataFrame
    counts: SplitCounts


def _normalize_forecast(forecast: DataFrame) -> DataFrame:
    require_columns(
        forecast, StructType.fromDDL(schemas.FORECAST).names, "The forecast"
    )
    return cast_date_columns(forecast, [START, END])


def deliver_forecast(
    forecast: DataFrame,
    level: str,
    target: VersionedTable,
    life_cycle: LifeCycle = LifeCycle(),
) -> Delivery:
    """Split ``forecast`` at ``level``, apply the life-cycle stages, validate the result and replace ``target``.

    Uses write-audit-publish: files are staged and validated before they become visible to readers. On
    :class:`SplitError` or any other failure, the previous version stays in place. Life-cycle stages may intentionally
    move or withhold volume, so if any are configured, volumes are reconciled before them and dates are revalidated after.
    """
    forecast = _normalize_forecast(forecast)
    split_df = disaccumulate(spread(forecast), level)
    version = target.stage(
        filter_deliverable(life_cycle.apply(split_df))
        if life_cycle.stages
        else split_df
    )
    staged_df = target.read(version)

    counts = validate_split(forecast, split_df if life_cycle.stages else staged_df)
    if life_cycle.stages:
        rows_out, invalid_count = staged_df.agg(
            F.count("*"), F.count_if(~has_valid_interval())
        ).first()
        if invalid_count:
            raise SplitError(
                f"{invalid_count} rows have invalid dates after the life-cycle stages"
            )
        counts = replace(counts, rows_out=rows_out)

    target.commit(version, level=level, **vars(counts))
    log.info("Published the forecast at level %s: %s", level, counts)
    return Delivery(target.read(version), counts)


@dataclass(frozen=True)
class CheckedDelivery:
    """All source rows with their ``outcome``, the quarantined rows, and the delivery built from the valid rows."""

    judged: DataFrame
    quarantine: DataFrame
    delivery: Delivery

    def summary(self, by: str) -> DataFrame:
        """Return source and published row counts and published hybrid volume, grouped by ``by`` and outcome."""
        source_df = self.judged.select(by, "outcome", F.lit(False).alias("_piece"))
        published_df = self.delivery.forecast.select(
            by,
            F.lit(PUBLISHED).alias("outcome"),
            F.lit(True).alias("_piece"),
            "hybrid_forecast_value",
        )
        return (
            union_by_name([source_df, published_df])
            .groupBy(by, "outcome")
            .agg(
                F.expr("count_if(NOT _piece) AS source_rows"),
                F.expr("count_if(_piece) AS piece_rows"),
                F.expr("coalesce(sum(hybrid_forecast_value), 0) AS published_hybrid"),
            )
        )


def deliver_checked_forecast(
    forecast: DataFrame,
    hierarchies: Mapping[Dimension, DataFrame],
    level: str,
    store: Warehouse,
) -> CheckedDelivery:
    """Publish the forecast rows that pass the quality checks, and quarantine the rest unsplit, with their outcome."""
    forecast = _normalize_forecast(forecast)
    classified_df = stash(classify_forecast_rows(forecast, hierarchies))
    is_valid = F.col("outcome") == PUBLISHED

    quarantine = store.target(FORECAST_QUARANTINE)
    quarantine_version = quarantine.stage(classified_df.filter(~is_valid))
    delivery = deliver_forecast(
        classified_df.filter(is_valid).drop("outcome"),
        level,
        store.target(FORECAST_OUTPUT),
    )
    quarantine.commit(quarantine_version)
    return CheckedDelivery(classified_df, quarantine.read(quarantine_version), delivery)
