"""A data quality run that can be resumed across multiple attempts."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.columns import literal_at
from demandkit.operators.checks import Check
from demandkit.operators.findings import evaluate_checks
from demandkit.operators.frames import small_table, union_by_name
from demandkit.sources.files import Folder
from demandkit.sources.versions import VersionLog

log = logging.getLogger(__name__)


@dataclass
class Attempt:
    """An attempt's completed checks and the reason for each failed check. Checks are identified by their ``repr``."""

    number: int
    completed: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)


class ResumableRun:
    """Runs a list of checks, persisting their findings and progress in a directory.

    Findings are committed atomically with the list of checks that produced them. If a run is interrupted, each check's
    findings are therefore stored either in full or not at all, and are never duplicated.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checks: Iterable[Check]
    ) -> None:
        self._spark = spark
        self._checks = {repr(check): check for check in checks}
        self._findings = VersionLog(spark, f"{folder}/findings")
        self._journal = Folder(spark, f"{folder}/attempts")

    def attempts(self) -> list[Attempt]:
        """Return the attempts that ran to completion, oldest first."""
        file_names = [
            name for name in sorted(self._journal.names()) if name.endswith(".json")
        ]
        return [
            Attempt(**json.loads(self._journal.read_text(name))) for name in file_names
        ]

    def attempt(self, tables: Mapping[str, DataFrame]) -> Attempt:
        """Run the pending checks. A failed check is recorded with its reason and does not block the others."""
        completed = self._completed()
        attempt = Attempt(
            1
            + max(
                [
                    0,
                    *completed.values(),
                    *[previous.number for previous in self.attempts()],
                ]
            )
        )
        if pending := [name for name in self._checks if name not in completed]:
            self._run(tables, pending, attempt)
        self._journal.create_text(
            f"{attempt.number:06d}.json", json.dumps(asdict(attempt))
        )
        return attempt

    def findings(self) -> DataFrame:
        """Return the findings stored so far, each with the ``check`` that produced it."""
        empty_df = (
            evaluate_checks(self._spark, {}, [])
            .findings()
            .withColumn("check", F.lit(""))
        )
        return union_by_name(
            [*map(self._findings.read, self._findings.history()), empty_df]
        )

    def progress(self) -> DataFrame:
        """Return each check's tables, completing ``attempt`` and ``findings`` count (both null while pending)."""
        completed = self._completed()
        rows = [
            (
                name,
                check.warning_type,
                check.table,
                getattr(check, "other", None),
                completed.get(name),
            )
            for name, check in self._checks.items()
        ]
        schema = "check string, warning_type string, first_table string, second_table string, attempt int"
        progress_df = small_table(self._spark, rows, schema).join(
            self.findings().groupBy("check").count(), "check", "left"
        )
        finding_count = F.when(
            F.col("attempt").isNotNull(), F.coalesce("count", F.lit(0))
        )
        return progress_df.withColumn("findings", finding_count).drop("check", "count")

    def _completed(self) -> dict[str, int]:
        history = self._findings.history()
        return {
            name: version.notes["attempt"]
            for version in history
            for name in version.notes["completed"]
        }

    def _run(
        self,
        tables: Mapping[str, DataFrame],
        check_names: Sequence[str],
        attempt: Attempt,
    ) -> None:
        """Run checks in one batch to share scans. On a Spark error, bisect the batch to isolate the failing checks."""
        try:
            results = evaluate_checks(
                self._spark, tables, [self._checks[name] for name in check_names]
            )
            attempt.failed |= {
                repr(skipped.check): skipped.reason for skipped in results.skipped
            }
            if completed := [
                name for name in check_names if name not in attempt.failed
            ]:
                findings = results.numbered_findings().withColumn(
                    "check", literal_at("check_no", check_names)
                )
                previous_versions = [
                    version.name for version in self._findings.history()
                ]
                metadata = {
                    "attempt": attempt.number,
                    "completed": completed,
                    "builds_on": previous_versions,
                }
                self._findings.publish(findings.drop("check_no"), **metadata)
                attempt.completed += completed
        except (PySparkException, Py4JJavaError) as error:
            if len(check_names) == 1:
                attempt.failed[check_names[0]] = _summarize_error(error)
                log.warning(
                    "%s failed: %s", check_names[0], attempt.failed[check_names[0]]
                )
            else:
                self._run(tables, check_names[: len(check_names) // 2], attempt)
                self._run(tables, check_names[len(check_names) // 2 :], attempt)


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
