"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts documents by a sequence of MinHash labels, so that similar documents are adjacent. The leading labels
are hashed into the ``root``; the rest, one byte each, form the ``path``. Any two documents that share a root and have
similar sketches end up in the same family, a connected component of candidate pairs.

In sparse regions, one scan compares all documents that share a root. In dense regions, the scan extends the required
prefix until few documents match, which connects large near-duplicate clusters cheaply. Entries left outside their
root's largest family are then compared against all other entries under that root, so no candidate is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.arrays import to_list_array, runs, sliding_window_min
from demandkit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    label_local_components,
)
from demandkit.llm.shingles import ShingleSets
from demandkit.llm.tables import join_lookup, checkpoint_and_cleanup
from demandkit.llm.tasks import Batches, Columns, map_partitions, align_batches_by_key
from demandkit.llm.texts import Texts

SIGNATURE_SCHEMA = "struct<keys: array<struct<root: long, path: long>>, sketch: binary>"

_PATH_LABELS = 8
# Number of MinHash values in a sketch, each truncated to two bits.
_SKETCH_HASHES = 256
# Discard a candidate only if its estimated similarity is this many standard deviations below the threshold.
_PREFILTER_STDDEVS = 5
# Target block size when comparing the entries under a dense root.
_BLOCK_ENTRIES = 4096


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. With the defaults, a pair with similarity 0.8 shares no root with probability 1e-5."""

    trees: int = 16
    root_labels: int = 3
    region_size: int = 32

    def sign(self, sets: ShingleSets) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` column with each set's key per tree and a sketch for estimating similarity."""
        depth = self.root_labels + _PATH_LABELS
        row_offsets = np.arange(len(sets.sizes) + 1)
        minhashes = sets.minhashes(max(self.trees * depth, _SKETCH_HASHES))
        labels = minhashes[:, : self.trees * depth].reshape(-1, depth)
        roots = labels[:, : self.root_labels].sum(axis=1).view(np.int64)
        paths = (
            labels[:, self.root_labels :]
            .astype(np.uint8)
            .view(">i8")
            .ravel()
            .astype(np.int64)
        )
        keys = to_list_array(
            row_offsets * self.trees,
            pa.StructArray.from_arrays([roots, paths], ["root", "path"]),
        )
        bit_planes = [
            np.packbits((minhashes[:, :_SKETCH_HASHES] >> bit & 1).astype(bool), axis=1)
            for bit in (62, 63)
        ]
        sketches = Texts(
            np.hstack(bit_planes).ravel(), row_offsets * (_SKETCH_HASHES // 4)
        ).to_arrow()
        return pa.StructArray.from_arrays([keys, sketches], ["keys", "sketch"])

    def families(
        self,
        signatures_df: DataFrame,
        threshold: float,
        block_entries: int = _BLOCK_ENTRIES,
    ) -> DataFrame:
        """Return a materialized DataFrame of each ``node`` in a candidate pair and its connected ``component``.

        Two ``doc_id``s form a candidate pair if their ``signature`` values suggest that their similarity may reach
        ``threshold``. The trees are range-partitioned, so a dense region is spread across as many tasks as it needs.
        """
        max_mismatches = _max_mismatches(threshold)
        entries_df = signatures_df.select(
            F.inline("signature.keys"), "doc_id", "signature.sketch"
        )
        # Break ties differently in each tree, so that entries with equal keys get different neighbours.
        sort_keys = ["root", "path", F.xxhash64("root", "doc_id")]
        sorted_df = entries_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        scanned_df = checkpoint_and_cleanup(
            map_partitions(
                sorted_df,
                partial(self._scan, max_mismatches),
                f"{EDGE_SCHEMA}, root long",
            )
        )
        components_df = connected_components(scanned_df.filter("root IS NULL"))

        unresolved_roots_df = checkpoint_and_cleanup(
            scanned_df.filter("root IS NOT NULL")
            .selectExpr("root", "true AS open")
            .distinct(),
            scanned_df,
        )
        members_df = join_lookup(
            join_lookup(entries_df, unresolved_roots_df, "root").filter("open"),
            components_df.toDF("doc_id", "label"),
            "doc_id",
        )
        members_df = checkpoint_and_cleanup(
            members_df.selectExpr(
                "root", "doc_id", "coalesce(label, doc_id) AS label", "sketch"
            ),
            unresolved_roots_df,
        )
        merged_df = components_df
        split_roots_df = checkpoint_and_cleanup(
            _find_split_roots(members_df, block_entries)
        )
        if not split_roots_df.isEmpty():
            cells_df = _build_cross_block_cells(
                join_lookup(members_df, split_roots_df, "root").filter("parties > 0")
            )
            cells_df = cells_df.repartition("cell").sortWithinPartitions("cell")
            edges_df = map_partitions(
                cells_df, partial(_find_cross_block_edges, max_mismatches), EDGE_SCHEMA
            )
            merged_df = connected_components(
                components_df.toDF("a", "b").union(edges_df)
            )
            delete_checkpoints(components_df)
        delete_checkpoints(members_df, split_roots_df)
        return merged_df

    def _scan(self, max_mismatches: float, batches: Batches) -> Iterator[Columns]:
        """Yield edges between similar neighbours and, in separate rows, roots that may still have uncompared pairs.

        These are the dense roots and the partition's first and last roots, which may continue in another partition.
        """
        size = self.region_size
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            entries = pa.concat_batches([*carryover, batch])
            roots = entries["root"].to_numpy()
            sketches = _decode_sketches(entries)
            if not carryover:
                yield _emit_unresolved_roots(roots[:1])
            yield _emit_unresolved_roots(
                np.unique(roots[size:][roots[size:] == roots[:-size]])
            )
            carryover = [entries[-2 * size :]]
            a, b = self._neighbours(
                _common_prefix_lengths(roots, entries["path"].to_numpy())
            )
            is_similar = _count_mismatches(sketches[a], sketches[b]) <= max_mismatches
            labels = label_local_components(len(entries), a[is_similar], b[is_similar])
            linked_rows = np.flatnonzero(labels != np.arange(len(labels)))
            ids = entries["doc_id"]
            yield [
                ids.take(labels[linked_rows]),
                ids.take(linked_rows),
                pa.nulls(len(linked_rows), pa.int64()),
            ]
        if carryover:
            yield _emit_unresolved_roots(carryover[0]["root"].to_numpy()[-1:])

    def _neighbours(self, prefix_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs for the first pass, given each sorted entry's common prefix length with the next.

        An entry's depth is that of its deepest ancestor with more than ``region_size`` entries, falling back to the
        root. Each entry is paired with its nearest neighbours under that ancestor.
        """
        size = self.region_size
        window_depths = sliding_window_min(np.pad(prefix_lengths, size), size)
        depths = np.maximum(-sliding_window_min(-window_depths, size + 1), 1)
        shared_lengths, left_by_gap = prefix_lengths, []
        for gap in range(1, size + 1):
            left_by_gap.append(
                np.flatnonzero(
                    shared_lengths >= np.minimum(depths[:-gap], depths[gap:])
                )
            )
            shared_lengths = np.minimum(shared_lengths[:-1], prefix_lengths[gap:])
        return np.concatenate(left_by_gap), np.concatenate(
            [left + gap for gap, left in enumerate(left_by_gap, 1)]
        )


def _emit_unresolved_roots(roots: np.ndarray) -> Columns:
    null_ids = pa.nulls(len(roots), pa.int64())
    return [null_ids, null_ids, roots]


def _find_split_roots(members_df: DataFrame, block_entries: int) -> DataFrame:
    """Return the roots that have multiple families.

    ``largest`` labels the largest family, ``blocks`` is the number of blocks needed for all entries, and ``parties``
    is the number of probe buckets needed for the entries outside the largest family.
    """
    by_root = (
        members_df.groupBy("root", "label")
        .agg(F.count("*").alias("entries"))
        .groupBy("root")
    )
    return by_root.agg(
        F.max(F.struct("entries", "label"))["label"].alias("largest"),
        F.ceil(F.sum("entries") / block_entries).alias("blocks"),
        F.ceil((F.sum("entries") - F.max("entries")) / block_entries).alias("parties"),
    ).filter("parties > 0")


def _build_cross_block_cells(members_df: DataFrame) -> DataFrame:
    """Build one cell per root, block and probe bucket (``party``).

    Probe rows, flagged by ``asks``, are the entries outside their root's largest family.
    """
    build_df = members_df.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "explode(sequence(0L, parties - 1)) AS party",
        "false AS asks",
    )
    probe_df = members_df.filter("label != largest").selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(doc_id), parties) AS party",
        "true AS asks",
    )
    return build_df.unionByName(probe_df).selectExpr(
        "xxhash64(root, block, party) AS cell", "label", "asks", "sketch"
    )


def _find_cross_block_edges(
    max_mismatches: float, batches: Batches
) -> Iterator[Columns]:
    for batch in align_batches_by_key(batches, "cell"):
        labels = batch["label"].to_numpy()
        is_probe = batch["asks"].to_numpy(zero_copy_only=False)
        merged_labels = labels.copy()
        sketches = _decode_sketches(batch)
        for start, size in zip(*runs(batch["cell"].to_numpy())):
            cell_labels = merged_labels[start : start + size]
            build_rows = np.flatnonzero(~is_probe[start : start + size])
            # Use column-major order so that each 64-bit word is compared across all entries in one contiguous pass.
            build_sketches = np.asfortranarray(sketches[start + build_rows])
            for row in np.flatnonzero(is_probe[start : start + size]):
                similar_labels = cell_labels[
                    build_rows[
                        _count_mismatches(build_sketches, sketches[start + row])
                        <= max_mismatches
                    ]
                ]
                if (similar_labels != cell_labels[row]).any():
                    matched_labels = np.append(similar_labels, cell_labels[row])
                    cell_labels[np.isin(cell_labels, matched_labels)] = (
                        matched_labels.min()
                    )
        yield [labels[labels != merged_labels], merged_labels[labels != merged_labels]]


def _decode_sketches(entries: pa.RecordBatch) -> np.ndarray:
    return (
        Texts.of(entries["sketch"])
        .data.view(np.uint64)
        .reshape(len(entries), 2, _SKETCH_HASHES // 64)
    )


def _count_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatch_bits = (left[..., 0, :] ^ right[..., 0, :]) | (
        left[..., 1, :] ^ right[..., 1, :]
    )
    return np.bitwise_count(mismatch_bits).sum(axis=-1)


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return each adjacent pair's common prefix length: 0 if roots differ, else 1 plus shared leading path labels."""
    path_xor = (paths[1:] ^ paths[:-1]).view(np.uint64)
    num_shared_labels = sum(
        path_xor < np.uint64(1 << 8 * suffix_bytes)
        for suffix_bytes in range(_PATH_LABELS)
    )
    return np.where(roots[1:] == roots[:-1], 1 + num_shared_labels, 0).astype(np.int8)


def _max_mismatches(threshold: float) -> float:
    mismatch_prob = 0.75 * (1 - threshold)
    return _SKETCH_HASHES * mismatch_prob + _PREFILTER_STDDEVS * math.sqrt(
        _SKETCH_HASHES * mismatch_prob * (1 - mismatch_prob)
    )
