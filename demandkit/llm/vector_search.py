"""Exact top-k search over a table of vectors, with one KD-tree per shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from demandkit.llm.arrays import list_sizes, runs
from demandkit.llm.kd_tree import KDTree, Metric
from demandkit.llm.tables import checkpoint_and_cleanup
from demandkit.llm.tasks import Batches, Columns, map_partitions

SHARD_VALUES = 4_000_000
LEAF_SIZE = 512

_QUERIES_PER_BATCH = 4096
_MAX_LONG = np.longdouble(2**63 - 1)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    shard_values: int = SHARD_VALUES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller id.
    Integer vectors get exact long scores, clamped to the long range; other vectors get double scores.

    Vectors are hash-partitioned into shards of about ``shard_values`` components. Each query searches one shard first,
    then uses its k-th best score as a lower bound to prune the trees and results of the remaining shards.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are kept, while queries are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or metric not in get_args(Metric):
        raise ValueError(
            f"Expected a positive k and one of the metrics {get_args(Metric)}"
        )
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (vectors, queries)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    points = _filter_valid_vectors(vectors, dtype)
    unique_queries = (
        _filter_valid_vectors(queries, dtype)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )

    num_points, num_dims = points.agg(
        F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    ).first()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        -(-num_points * num_dims // shard_values),
        min(parallelism, num_points // (4 * leaf_size)),
    )
    search = _ShardedSearch(num_shards, k, metric, leaf_size, dtype)

    first_pass = checkpoint_and_cleanup(
        search.run(
            points,
            unique_queries.withColumns(
                {"shard": search.home(), "floor": F.lit(None).cast(dtype)}
            ),
        )
    )
    lower_bound = F.when(F.count("*") == k, F.min("score"))
    bounds = first_pass.groupBy(F.col("query_id").alias("vec_id")).agg(
        lower_bound.alias("floor")
    )
    probes = unique_queries.join(bounds, "vec_id", "left").withColumn(
        "shard", F.expr(f"explode(sequence(0, {num_shards - 1}))")
    )
    matches = first_pass.union(
        search.run(points, probes.filter(F.col("shard") != search.home()))
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return typed.toDF("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


@dataclass(frozen=True)
class _ShardedSearch:
    shards: int
    k: int
    metric: Metric
    leaf_size: int
    kind: str

    def home(self) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(self.shards)).cast("int")

    def run(self, points: DataFrame, queries: DataFrame) -> DataFrame:
        """Build one shard's KD-tree per task, then run that shard's queries against it in batches."""
        sharded = points.withColumns({"shard": self.home(), "is_query": F.lit(False)})
        combined = sharded.unionByName(
            queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
        )
        ordered = combined.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "is_query"
        )
        return map_partitions(
            ordered, self._search, f"query_id long, vec_id long, score {self.kind}"
        )

    def _search(self, batches: Batches) -> Iterator[Columns]:
        for _, shard_batches in groupby(
            _split_by_shard_and_role(batches),
            key=lambda batch: batch["shard"][0].as_py(),
        ):
            point_batches: list[pa.RecordBatch] = []
            tree, points = None, np.empty((0, 0))
            for batch in shard_batches:
                if not batch["is_query"][0].as_py():
                    point_batches.append(batch)
                elif point_batches:
                    num_dims = int(list_sizes(batch["embedding"]).max())
                    if tree is None or num_dims > points.shape[1]:
                        shard = pa.concat_batches(point_batches)
                        points = _to_matrix(shard["embedding"], num_dims)
                        tree = KDTree(
                            shard["vec_id"].to_numpy(), points, self.leaf_size
                        )
                    yield self._answer(tree, points, batch)

    def _answer(
        self, tree: KDTree, points: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        queries = _to_matrix(batch["embedding"], points.shape[1])
        # Doubles represent integers exactly only up to 2^53.
        if (
            self.kind == "long"
            and (np.abs(points).max() + np.abs(queries).max()) ** 2 * points.shape[1]
            >= 2**53
        ):
            queries = queries.astype(np.longdouble)
        lower_bounds = batch["floor"].fill_null(0).to_numpy().astype(queries.dtype)
        lower_bounds[batch["floor"].is_null().to_numpy(zero_copy_only=False)] = -np.inf
        query_idx, ids, scores = tree.search(
            batch["vec_id"].to_numpy(), queries, lower_bounds, self.k, self.metric
        )
        if self.kind == "long":
            scores = np.clip(scores, -_MAX_LONG, _MAX_LONG).astype(np.int64)
        return [batch["vec_id"].take(query_idx), ids, scores]


def _split_by_shard_and_role(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size slices, each containing only points or only queries from a single shard."""
    for batch in batches:
        chunk_ids = np.arange(len(batch)) // _QUERIES_PER_BATCH
        for start, size in zip(
            *runs(
                batch["shard"].to_numpy(), batch["is_query"].to_numpy(False), chunk_ids
            )
        ):
            yield batch.slice(start, size)


def _to_matrix(vectors: pa.Array, min_dims: int) -> np.ndarray:
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), max(min_dims, sizes.max(), 1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
