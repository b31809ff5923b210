"""Exact Jaccard connected components within candidate families, verified on full shingle sets.

The unit of work is a *cell*: a bounded number of sets, among which one task finds every match and emits only the edges
needed to preserve connectivity. The table of all pairs is never materialized.

Most families fit in one cell. Larger ones are hash-partitioned into blocks, which overlap slightly so that a dense
family is connected in one pass. Documents outside the largest component are then compared against every block, so no
match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    runs,
)
from demandkit.llm.components import EDGE_SCHEMA, connected_components
from demandkit.llm.shingles import ShingleSets
from demandkit.llm.tables import join_lookup, checkpoint_and_cleanup
from demandkit.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    align_batches_by_key,
)

BLOCK_SHINGLES = 300_000

# Fixed weight added to each document's shingle count, which bounds the number of short documents per block.
_DOCUMENT_OVERHEAD = 200
# One in this many documents is replicated to its parent block, with the blocks arranged as a binary tree.
_VISITOR_RATE = 8


def find_exact_components(
    members_df: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``node`` and ``component`` for each member at least ``percent`` percent similar to another in its family.

    ``members_df`` must be materialized, with columns ``doc_id``, ``family``, ``n_shingles`` and binary ``shingles``.
    """
    weight = F.col("n_shingles") + _DOCUMENT_OVERHEAD
    block_counts_df = members_df.groupBy("family").agg(
        F.ceil(F.sum(weight) / block_shingles).alias("blocks")
    )
    large_families_df = checkpoint_and_cleanup(block_counts_df.filter("blocks > 1"))
    blocked_df = join_lookup(members_df, large_families_df, "family").withColumns(
        {
            "block": F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1))),
            "weight": weight,
        }
    )
    replica_block = F.when(
        F.hash("doc_id") % _VISITOR_RATE == 0, F.expr("block div 2")
    ).otherwise(F.col("block"))
    replicated_df = blocked_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("block", replica_block)))
    )
    cells_df = replicated_df.selectExpr(
        "xxhash64(family, block) AS cell", "doc_id AS label", "true AS asks", "shingles"
    )
    components_df = connected_components(_find_cell_edges(cells_df, percent))
    if not large_families_df.isEmpty():
        components_df = _merge_across_blocks(
            components_df, blocked_df.filter("blocks > 1"), percent, block_shingles
        )
    delete_checkpoints(large_families_df)
    return components_df


def _merge_across_blocks(
    components_df: DataFrame, blocked_df: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Merge the per-block components of large families using cross-block edges."""
    labelled_df = blocked_df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled_df = labelled_df.withColumn("label", F.coalesce("component", "doc_id"))
    merged_df = components_df
    split_families_df = checkpoint_and_cleanup(
        _find_split_families(labelled_df, block_shingles)
    )
    if not split_families_df.isEmpty():
        edges_df = _find_cell_edges(
            _build_cross_block_cells(
                join_lookup(labelled_df, split_families_df, "family").filter(
                    "parties > 0"
                )
            ),
            percent,
        )
        merged_df = connected_components(components_df.toDF("a", "b").union(edges_df))
        delete_checkpoints(components_df)
    delete_checkpoints(split_families_df)
    return merged_df


def _find_split_families(labelled_df: DataFrame, block_shingles: int) -> DataFrame:
    """Return the families that have multiple components.

    ``largest`` labels the largest component, and ``parties`` is the number of block-sized buckets needed for the rest.
    """
    weights_df = labelled_df.groupBy("family", "label").agg(
        F.sum("weight").alias("weight")
    )
    num_probe_buckets = F.ceil((F.sum("weight") - F.max("weight")) / block_shingles)
    largest_label = F.max(F.struct("weight", "label"))["label"]
    return (
        weights_df.groupBy("family")
        .agg(largest_label.alias("largest"), num_probe_buckets.alias("parties"))
        .filter("parties > 0")
    )


def _build_cross_block_cells(members_df: DataFrame) -> DataFrame:
    """Build one cell per family, block and probe bucket (``party``).

    Probe rows, flagged by ``asks``, are the documents outside their family's largest component.
    """
    build_df = members_df.withColumn(
        "party", F.expr("explode(sequence(0L, parties - 1))")
    ).withColumn("asks", F.lit(False))
    remaining_df = members_df.filter("label != largest").withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )
    probe_df = remaining_df.withColumns(
        {"party": F.pmod(F.xxhash64("doc_id"), "parties"), "asks": F.lit(True)}
    )
    return build_df.unionByName(probe_df).selectExpr(
        "xxhash64(family, block, party) AS cell", "label", "asks", "shingles"
    )


def _find_cell_edges(cells_df: DataFrame, percent: int) -> DataFrame:
    return map_partitions(
        cells_df.repartition("cell").sortWithinPartitions("cell"),
        partial(_links, percent),
        EDGE_SCHEMA,
    )


def _links(percent: int, batches: Batches) -> Iterator[Columns]:
    for batch in align_batches_by_key(
        slice_batches(batches, "shingles", SLICE_BYTES), "cell"
    ):
        labels = batch["label"].to_numpy()
        is_probe = batch["asks"].to_numpy(zero_copy_only=False)
        merged_labels = labels.copy()
        for start, size in zip(*runs(batch["cell"].to_numpy())):
            index = OverlapIndex(
                ShingleSets.from_arrow(batch["shingles"].slice(start, size))
            )
            cell_labels = merged_labels[start : start + size]
            for row in np.flatnonzero(is_probe[start : start + size]):
                in_other_component = cell_labels != cell_labels[row]
                if not in_other_component.any():
                    break
                # Use the minimum label so that a retried task emits the same edges regardless of row order.
                matched_labels = np.append(
                    cell_labels[in_other_component & index.reaches(row, percent)],
                    cell_labels[row],
                )
                cell_labels[np.isin(cell_labels, matched_labels)] = matched_labels.min()
        yield [labels[labels != merged_labels], merged_labels[labels != merged_labels]]


class OverlapIndex:
    """Inverted index for exact Jaccard comparison of one set against all others in a cell.

    Near-duplicates share most shingles, so each set is indexed only by its symmetric difference from the majority
    shingles. This preserves pairwise differences and keeps the posting lists short.
    """

    def __init__(self, sets: ShingleSets) -> None:
        self._sizes = sets.sizes
        set_ids = sizes_to_group_ids(self._sizes)
        _, shingle_ids, doc_frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_common = 2 * doc_frequencies > len(self._sizes)
        common_mask = is_common[shingle_ids]
        rare_mask = ~is_common[shingle_ids]
        is_missing = np.ones((len(self._sizes), is_common.sum()), bool)
        is_missing[
            set_ids[common_mask], (np.cumsum(is_common) - 1)[shingle_ids[common_mask]]
        ] = False
        missing_rows, missing_columns = np.nonzero(is_missing)

        set_ids = np.concatenate([set_ids[rare_mask], missing_rows])
        shingle_ids = np.concatenate(
            [shingle_ids[rare_mask], np.flatnonzero(is_common)[missing_columns]]
        )
        self._deviations = np.bincount(set_ids, minlength=len(self._sizes))
        self._by_owner = np.split(
            shingle_ids[np.argsort(set_ids, stable=True)], np.cumsum(self._deviations)
        )
        self._list_sizes = np.bincount(shingle_ids)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        self._lists = set_ids[np.argsort(shingle_ids)]

    def reaches(self, row: int, percent: int) -> np.ndarray:
        """Return a mask of the sets whose Jaccard similarity to set ``row`` is at least ``percent`` percent."""
        probe_deviations = self._by_owner[row]
        postings = self._lists[
            concat_ranges(
                self._list_starts[probe_deviations], self._list_sizes[probe_deviations]
            )
        ]
        symmetric_diff_sizes = (
            self._deviations
            + len(probe_deviations)
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        size_sums = self._sizes + self._sizes[row]
        return 100 * (size_sums - symmetric_diff_sizes) >= percent * (
            size_sums + symmetric_diff_sizes
        )
