"""Data-quality checks and forecast disaccumulation for demand planning, on Apache Spark.

* ``functions``: column expressions for periods, date parsing, day bitmasks and formatting findings.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``sources``: reading a warehouse directory and writing tables safely.
* ``plans``: multi-step jobs that write their results.
* ``streaming``: the checks and the forecast split as Structured Streaming jobs.
* ``queries``: predefined entry points over the standard warehouse tables.
"""

from demandkit.operators.checks import KeyCheck, RangeCheck, TimeCheck
from demandkit.operators.findings import evaluate_checks
from demandkit.operators.life_cycle import LifeCycle
from demandkit.operators.reports import summarize
from demandkit.operators.splitting import disaccumulate
from demandkit.plans.forecast_delivery import deliver_forecast
from demandkit.plans.quality_run import QualityConfig, run_quality_checks
from demandkit.session import build_session
from demandkit.sources.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "KeyCheck",
    "LifeCycle",
    "QualityConfig",
    "RangeCheck",
    "TimeCheck",
    "Warehouse",
    "build_session",
    "deliver_forecast",
    "disaccumulate",
    "evaluate_checks",
    "run_quality_checks",
    "summarize",
]
