"""A ledger that tracks the state of findings across data quality runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import hash_columns, quoted
from demandkit.operators.frames import union_by_name
from demandkit.sources.versions import VersionedTable


def filter_loaded_before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Return the rows loaded before ``cutoff``, for replaying past runs. Rows with a null load time are excluded."""
    return df.filter(
        F.col("modified_dttm") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def compute_content_hash(tables: Iterable[DataFrame]) -> str:
    """Hash the tables' contents into a run id that is independent of row order and file layout."""
    hashes = union_by_name(
        df.select(hash_columns(df.columns).cast("decimal(28, 0)").alias("hash"))
        for df in tables
    )
    row_count, hash_sum = hashes.agg(F.count("*"), F.sum("hash")).first()
    return f"{row_count}-rows-{int(hash_sum or 0) % 2**64:016x}"


def merge_into_ledger(
    ledger: VersionedTable, run_id: str, findings: DataFrame
) -> DataFrame:
    """Merge a run's findings into the ledger, using all columns as the key, and return the updated ledger.

    A finding's ``state`` is ``open`` if it appears in both this run and the previous one, ``new`` if only in this run,
    and ``resolved`` if absent from this run. The ledger records merged run ids, so the merge is idempotent.
    """
    current_version = ledger.current()
    merged_runs = current_version.notes["runs"] if current_version else []
    if run_id in merged_runs:
        return ledger.read(current_version)

    keys = [quoted(name) for name in findings.columns]
    occurrences = findings.selectExpr(*keys, "true AS _now", "false AS _before")
    if current_version:
        occurrences = occurrences.union(
            ledger.read(current_version).selectExpr(
                *keys, "false", "state <> 'resolved'"
            )
        )
    state = F.expr(
        "CASE WHEN NOT bool_or(_now) THEN 'resolved' WHEN bool_or(_before) THEN 'open' ELSE 'new' END"
    )
    return ledger.publish(
        occurrences.groupBy(*keys).agg(state.alias("state")),
        runs=[*merged_runs, run_id],
    )
