"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.execution import get_shuffle_partitions
from demandkit.llm.arrays import (
    list_sizes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from demandkit.llm.packing_plan import SequenceLayout, plan_layouts
from demandkit.llm.tables import select_id_and_text, checkpoint_and_cleanup
from demandkit.llm.tasks import Columns, map_slices
from demandkit.llm.texts import Texts
from demandkit.llm.tokenizing import ENCODING_SLICE_BYTES, TokenizerFile
from demandkit.operators.frames import small_table

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and split those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``token_ids`` as
    little-endian int32 values. Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields one piece containing ``eos_token_id``. Each row is treated as a separate document regardless of its id, and
    other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        encoded = tokenizer.encode(batch["text"])
        token_counts = list_sizes(encoded).astype(np.int64)
        flat_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
        ).astype("<i4", copy=False)
        piece_counts = token_counts // capacity + 1
        row_idx = sizes_to_group_ids(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = token_counts[row_idx] % capacity + 1 + piece_idx * capacity
        starts = np.maximum(ends - capacity, 0)
        token_ids = Texts(
            flat_ids.view(np.uint8), 4 * sizes_to_offsets(ends - starts)
        ).to_arrow()
        return [
            batch["doc_id"].take(row_idx),
            piece_idx,
            starts,
            ends - starts,
            token_ids,
        ]

    return map_slices(
        select_id_and_text(docs), split_batch, _PIECE_SCHEMA, size=ENCODING_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_groups: int = 256,
    small_piece_ratio: float = 1 / 8,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing contiguously into a near-minimal number of sequences.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. All columns are preserved, duplicate rows are packed separately, and empty input returns no rows.
    Only the length histogram is collected to the driver (see :func:`plan_layouts`); each piece is mapped to a slot by
    its rank among pieces of the same length.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    checkpointed = checkpoint_and_cleanup(
        unassigned.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    )
    length_counts = checkpointed.groupBy(
        F.when(F.col("length").between(1, capacity), F.col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length that is not between 1 and {capacity}"
        )

    # The number of slots is bounded by the capacity and the number of groups.
    layouts = plan_layouts(histogram, capacity, max_groups, small_piece_ratio)
    slots = small_table(pieces.sparkSession, _iter_slots(layouts), _SLOT_SCHEMA)
    rank = F.col("rank")
    slot_candidates = _rank_within_length(checkpointed).join(
        F.broadcast(slots), "length"
    )
    return slot_candidates.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    ).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length. The window is salted because one length may hold most rows."""
    n_buckets = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_buckets))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked = salted.withColumn("in_slice", rank_in_bucket).join(
        bucket_offsets, ["length", "slice"]
    )
    return ranked.select(
        "length", "row", (F.col("before") + F.col("in_slice")).alias("rank")
    )


def _iter_slots(layouts: Iterable[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per layout slot, with the range of piece ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.slots:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * layout.count, copies, sequence_id, offset
            next_rank[length] += copies * layout.count
            offset += length * copies
        sequence_id += layout.count
