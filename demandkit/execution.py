"""Execution utilities: checkpoints that survive executor loss, size checks and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from demandkit.sources.files import Folder

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Parquet checkpoints created during each active @tidies_up call, outermost call first.
_checkpoint_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "stash_logs", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of the cluster share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="demandkit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory, so plans that reuse it compute it only once."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def stash(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` as Parquet, so that Spark plans downstream joins from its actual size.

    Use this in iterative algorithms: :func:`checkpoint` inherits the size estimate of its plan, and estimates multiply
    at every join.
    """
    return _stash(frame)


def stash_flagged(frame: DataFrame, flag: str) -> tuple[DataFrame, bool]:
    """Like :func:`stash`, but also return whether the boolean column ``flag`` is true in any row, with no extra job."""
    checkpoint_df = _stash(frame, flag)
    return checkpoint_df, Folder(
        frame.sparkSession, _checkpoint_paths[checkpoint_df]
    ).has(f"{flag}=true")


def _stash(frame: DataFrame, *partition_by: str) -> DataFrame:
    path = new_checkpoint_path(frame.sparkSession, "stash")
    frame.write.partitionBy(*partition_by).parquet(path)
    checkpoint_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    for scope in _checkpoint_scopes.get():
        scope.append(checkpoint_df)
    return checkpoint_df


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files of Parquet checkpoints that are no longer needed. Other DataFrames are ignored."""
    for frame in dfs:
        if path := _checkpoint_paths.pop(frame, None):
            Folder(frame.sparkSession, path).remove()


def tidies_up(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete the Parquet checkpoints it creates, except those its result reads.

    If the operator fails, all of its checkpoints are deleted. Checkpoints created before the call are unaffected.
    The operator must not expose its own checkpoints other than through its result.
    """

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        scope: list[DataFrame] = []
        input_dirs: set[str] = set()
        token = _checkpoint_scopes.set((*_checkpoint_scopes.get(), scope))
        try:
            result_df = operator(*args, **kwargs)
            if scope:
                input_dirs = {
                    dir_name
                    for file in result_df.inputFiles()
                    for dir_name in file.split("/")[:-1]
                }
            return result_df
        finally:
            _checkpoint_scopes.reset(token)
            delete_checkpoints(
                *[
                    df
                    for df in scope
                    if _checkpoint_paths.get(df, "").rpartition("/")[2]
                    not in input_dirs
                ]
            )

    return wrapper


def can_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores, ahead of a step that multiplies its rows.

    A DataFrame with enough partitions for more than half the cores, as any large one has, is returned unchanged.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
