"""Find duplicate windows in a corpus so that those already present in an earlier document can be removed.

A window is a fixed number of consecutive *units*, words or bytes. Shuffling every window would move many times the
corpus size, so windows are grouped by an *anchor*: the minimum hash of their shorter substrings (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors. Adjacent windows usually share one and form a *segment*.

1. Count anchors. A segment whose anchor occurs once cannot contain a repeat and is filtered out.
2. Key the remaining segments by the block of text (*stretch*) in which their anchor first occurs. Segments of a
   duplicated passage then share a key and are merged, so their overlap is shuffled only once.
3. Shuffle segments by key into shards, where a *matcher* finds exact repeats. If the segments still exceed the corpus
   size, the keys can be processed in several passes (*waves*) to bound peak shuffle disk usage.
4. Join the repeats back to their documents.

Segments with a very frequent (*hot*) anchor are first matched locally, then against segments with the same first
window, which eliminates most copies of a common line. An anchor's remaining segments go to one shard if they fit.
Otherwise, each distinct window is keyed by its own hash. This spreads a duplicate cluster or a common line across all
shards, so no shard grows with the number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    runs,
    sliding_window_min,
)
from demandkit.llm.hashing import mix64, hash_windows
from demandkit.llm.tables import (
    unique_column_name,
    select_id_and_text,
    join_lookup,
    checkpoint_and_cleanup,
)
from demandkit.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    align_batches_by_key,
)
from demandkit.llm.texts import Texts, WordSpans
from demandkit.operators.frames import union_by_name

# Takes segments, their document ids and the window size. Returns one flag per window of each segment, in order,
# indicating whether the window also occurs in a segment with a smaller document id.
Matcher = Callable[[Texts, np.ndarray, int], np.ndarray]

HOT_ANCHOR_SEGMENTS = 1024
SHARD_BYTES = 256 << 10
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Anchors can be short because a collision only means sharing a shard. The higher bits hold an anchor's copy index.
_ANCHOR_BITS = 48
# The ``place`` column packs a window range into one integer: the count in these low bits, the first window above them.
_COUNT_BITS = 32
_WINDOWS_PER_BATCH = 4096
# A run of consecutive windows in one text. Rows with null content are confirmed repeats.
_RUN_SCHEMA = "doc_id long, version int, place long, content binary, hot_anchor long"
_RUN_COLUMNS = ["doc_id", "version", "place", "content", "hot_anchor"]


@dataclass(frozen=True)
class TextUnits:
    """A batch of texts viewed as words if ``words`` is set, or as bytes otherwise."""

    texts: Texts
    words: WordSpans | None = None

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first unit, followed by the total number of units."""
        return (self.texts if self.words is None else self.words).offsets

    def values(self) -> np.ndarray:
        """Return the byte value or word hash of each unit."""
        return self.texts.data if self.words is None else self.words.hashes()

    def content(self, first: np.ndarray, count: np.ndarray | int) -> pa.Array:
        """Return the text of ``count`` units starting at each index in ``first``."""
        if self.words is None:
            return self.texts.slices(first, first + count)
        return self.texts.slices(
            self.words.starts[first], self.words.ends[first + count - 1]
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeated windows of ``width`` units, anchored on substrings of ``anchor_width`` units."""

    by_word: bool
    width: int
    anchor_width: int
    matcher: Matcher
    hot_segments: int = HOT_ANCHOR_SEGMENTS
    waves: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_width <= self.width:
            raise ValueError(
                "A window needs at least one unit, and at least as many as its anchor"
            )

    @property
    def stretch(self) -> int:
        """Units per shuffle key. Larger blocks would save little overlap, and a key receives every copy of its block."""
        return self.width * (2 if self.by_word else 8)

    def units(self, column: pa.Array) -> TextUnits:
        """Split a text column into units."""
        texts = Texts.of(column)
        return TextUnits(texts, WordSpans.of(texts) if self.by_word else None)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window that lies within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_group_ids(counts)


def with_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Replace ``text`` with a struct of the ``text`` and its ``repeats``, for use with :func:`merge_repeat_spans`."""
    texts_df = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    corpus_metrics = Observation()
    candidates_df = checkpoint_and_cleanup(
        _find_candidate_segments(
            texts_df.observe(
                corpus_metrics, F.sum(F.octet_length("text")).alias("bytes")
            ),
            search,
        )
    )
    hot_anchors_df = candidates_df.filter(F.col("total") >= search.hot_segments).select(
        "anchor", F.lit(True).alias("hot")
    )
    hot_anchors_df = checkpoint_and_cleanup(hot_anchors_df.distinct())
    keyed_df = (
        _assign_segment_keys(join_lookup(candidates_df, hot_anchors_df, "anchor"))
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    segments_df = checkpoint_and_cleanup(
        map_partitions(keyed_df, _merge_adjacent_segments, keyed_df.schema),
        candidates_df,
        hot_anchors_df,
    )

    num_waves = _estimate_wave_count(segments_df, corpus_metrics, search)
    wave_dfs = [
        segments_df.filter(F.pmod("key", F.lit(num_waves)) == wave)
        for wave in range(num_waves)
    ]
    repeats_df = union_by_name(
        _match_segments(texts_df, wave_df, search) for wave_df in wave_dfs
    )
    delete_checkpoints(segments_df)

    doc_id_col, version_col, ranges_col = (
        unique_column_name(docs, name) for name in ("owner", "version", "places")
    )
    repeats_by_text_df = (
        repeats_df.groupBy("doc_id", "version")
        .agg(F.collect_list("place"))
        .toDF(doc_id_col, version_col, ranges_col)
    )
    text = F.col("text").cast("string")
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.hash(text) == F.col(version_col)
    )
    joined_df = docs.join(
        _disable_broadcast(repeats_by_text_df), join_condition, "left"
    )
    text_with_repeats = F.struct(text.alias("text"), F.col(ranges_col).alias("repeats"))
    return joined_df.withColumn("text", text_with_repeats).drop(
        doc_id_col, version_col, ranges_col
    )


def merge_repeat_spans(
    repeats: pa.Array, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats into sorted spans: text index, and start and end unit within that text."""
    row_idx = sizes_to_group_ids(list_sizes(repeats))
    first_window, window_counts = _unpack_window_ranges(repeats.flatten())
    # Leave a one-position gap between texts so that their spans are never merged.
    text_offsets = offsets[row_idx] + row_idx
    order = np.argsort(text_offsets + first_window)
    starts = text_offsets + first_window[order]
    max_ends = np.maximum.accumulate(starts + window_counts[order] + width - 1)
    group_starts, group_sizes = runs(np.cumsum(starts > np.append(-1, max_ends)[:-1]))
    return (
        row_idx[group_starts],
        starts[group_starts] - text_offsets[group_starts],
        max_ends[group_starts + group_sizes - 1] - text_offsets[group_starts],
    )


def to_span_lists(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: int
) -> pa.Array:
    """Convert the result of :func:`merge_repeat_spans` to a column of type ``SPANS_SCHEMA``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(sizes_to_offsets(np.bincount(row_idx, minlength=rows)), spans)


def _find_candidate_segments(texts_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return segments whose anchor recurs. Unsalted rows carry the anchor's ``total`` and its first ``stretch``."""
    # Routing keys depend on which rows share a slice, so a retried task must see its rows in the same order.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    segments_df = map_slices(
        sorted_df,
        partial(_build_anchor_segments, search),
        "route long, weight int, doc_id long, place long",
    )
    route_aggs = {
        "total": F.sum("weight"),
        "first_doc": F.min("doc_id"),
        "first_place": F.min_by("place", "doc_id"),
    }
    counted_df = segments_df.withColumns(
        {
            name: agg.over(Window.partitionBy("route"))
            for name, agg in route_aggs.items()
        }
    )

    anchor = F.col("route").bitwiseAND((1 << _ANCHOR_BITS) - 1)
    stretch_idx = F.floor(F.shiftright("first_place", _COUNT_BITS) / search.stretch)
    stretch = F.when(F.col("route") == anchor, F.hash("first_doc", stretch_idx)).alias(
        "stretch"
    )
    return counted_df.filter("total > 1").select(
        anchor.alias("anchor"), "weight", "total", stretch, "doc_id", "place"
    )


def _build_anchor_segments(search: RepeatSearch, batch: pa.RecordBatch) -> Columns:
    """Build a slice's segments, weighted by their anchor's count in the slice. Salt all but the first per anchor."""
    units = search.units(batch["text"])
    starts, row_idx = window_starts(units.offsets, search.width)
    hashes = hash_windows(units.values(), search.anchor_width)
    min_hashes = sliding_window_min(hashes, search.width - search.anchor_width + 1)[
        starts
    ]
    first, window_counts = runs(row_idx, min_hashes)
    anchors = (mix64(min_hashes[first]) >> (64 - _ANCHOR_BITS)).view(np.int64)

    order = np.argsort(anchors, stable=True)
    first = first[order]
    window_counts = window_counts[order]
    anchors = anchors[order]
    _, copy_counts = runs(anchors)
    salt = concat_ranges(np.zeros_like(copy_counts), copy_counts)
    packed_ranges = _pack_window_ranges(
        starts[first] - units.offsets[row_idx[first]], window_counts
    )
    return [
        anchors | salt << _ANCHOR_BITS,
        np.repeat(copy_counts, copy_counts),
        batch["doc_id"].take(row_idx[first]),
        packed_ranges,
    ]


def _assign_segment_keys(segments_df: DataFrame) -> DataFrame:
    """Assign the same ``key`` to all segments of an anchor: its first stretch, or the anchor itself if it is hot.

    Salted copies take the stretch from the unsalted row. Their anchor is not hot, so these partitions are bounded.
    """
    has_copies = F.col("hot").isNull() & (F.col("weight") > 1)
    copies_df = segments_df.filter(has_copies).withColumn(
        "stretch", F.min("stretch").over(Window.partitionBy("anchor"))
    )
    return union_by_name([copies_df, segments_df.filter(~has_copies)]).selectExpr(
        "doc_id",
        "if(hot, anchor, stretch) AS key",
        "if(hot, weight, NULL) AS hot_copies",
        "place",
    )


def _merge_adjacent_segments(batches: Batches) -> Iterator[Columns]:
    """Merge segments that are adjacent in a document and have the same key."""
    for aligned_batch in align_batches_by_key(batches, "doc_id"):
        batch = aligned_batch.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        first, window_counts = _unpack_window_ranges(batch["place"])
        is_hot = batch["hot_copies"].is_valid().to_numpy(zero_copy_only=False)
        group_starts, _ = runs(
            batch["doc_id"].to_numpy(),
            batch["key"].to_numpy(),
            is_hot,
            first - sizes_to_offsets(window_counts)[:-1],
        )
        yield [
            *batch.drop_columns("place").take(group_starts).columns,
            _pack_window_ranges(
                first[group_starts], np.add.reduceat(window_counts, group_starts)
            ),
        ]


def _estimate_wave_count(
    segments_df: DataFrame, corpus_metrics: Observation, search: RepeatSearch
) -> int:
    """Estimate the fewest waves that keep each within the corpus size, since every wave reshuffles the texts."""
    # The byte size of a word segment is unknown until its content is extracted.
    if search.by_word or search.waves == 1:
        return search.waves
    window_count = F.col("place") % (1 << _COUNT_BITS)
    # A hot segment's windows are shuffled individually, but only once for all its copies in a slice.
    segment_bytes = F.coalesce(
        window_count * search.width / F.col("hot_copies"),
        window_count + search.width - 1,
    )
    shuffle_bytes = segments_df.agg(F.sum(segment_bytes)).first()[0]
    return (
        min(search.waves, math.ceil(shuffle_bytes / corpus_metrics.get["bytes"]))
        if shuffle_bytes
        else 1
    )


def _match_segments(
    texts_df: DataFrame, segments_df: DataFrame, search: RepeatSearch
) -> DataFrame:
    segment = F.struct(
        "key",
        F.when(F.col("hot_copies").isNotNull(), F.col("key")).alias("hot_anchor"),
        "place",
    )
    segments_by_doc_df = (
        segments_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(segment).alias("segments"))
    )
    # The version distinguishes texts that share an id, so each is joined only to its own repeats.
    candidate_texts_df = texts_df.join(
        _disable_broadcast(segments_by_doc_df), "doc_id"
    ).withColumn("version", F.hash("text"))

    extracted_df = map_partitions(
        candidate_texts_df,
        partial(_extract_segments, search),
        f"key long, {_RUN_SCHEMA}",
    )
    matched_df = checkpoint_and_cleanup(
        map_partitions(
            _with_empty_duplicates(_sharded(extracted_df)),
            partial(_match_shards, search),
            _RUN_SCHEMA,
        )
    )
    remaining_df = matched_df.filter("content IS NOT NULL")
    if remaining_df.isEmpty():
        return matched_df
    return union_by_name(
        [matched_df.filter("content IS NULL"), _match_remaining(remaining_df, search)]
    )


def _match_remaining(remaining_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Match the remaining hot segments by anchor if they fit in one shard, or by individual window otherwise."""
    anchor_sizes_df = remaining_df.groupBy("hot_anchor").agg(
        (F.sum(F.length("content")) > SHARD_BYTES).alias("crowded")
    )
    oversized_anchors_df = checkpoint_and_cleanup(anchor_sizes_df.filter("crowded"))
    flagged_df = join_lookup(remaining_df, oversized_anchors_df, "hot_anchor")
    unsplit_df = (
        flagged_df.filter("crowded IS NULL")
        .drop("crowded")
        .withColumnRenamed("hot_anchor", "key")
    )
    to_split_df = flagged_df.filter("crowded").sortWithinPartitions("doc_id", "version")
    windows_df = map_partitions(
        to_split_df,
        partial(_split_hot_segments, search),
        f"key long, {_RUN_SCHEMA}, twins array<long>",
    )
    shards_df = _sharded(
        union_by_name([windows_df, _with_empty_duplicates(unsplit_df)])
    )
    return checkpoint_and_cleanup(
        map_partitions(shards_df, partial(_match_shards, search), _RUN_SCHEMA),
        oversized_anchors_df,
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join: per-document lists grow with the corpus, and Spark underestimates them when compressed."""
    return df.hint("merge")


def _sharded(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "doc_id")


def _with_empty_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``twins`` as empty lists, because Spark takes quadratic time to pass consecutive null lists to Python."""
    return rows.withColumn("twins", F.array().cast("array<long>"))


def _extract_segments(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    """Yield segments with their content and shuffle key."""
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        units = search.units(batch["text"])
        segments = batch["segments"].flatten()
        row_idx = sizes_to_group_ids(list_sizes(batch["segments"]))
        first, window_counts = _unpack_window_ranges(segments.field("place"))
        # Windows that extend past the end of this text belong to another text with the same id.
        window_counts = np.minimum(
            window_counts, np.diff(units.offsets)[row_idx] - first - search.width + 1
        )
        order = np.lexsort((first, row_idx))
        valid_idx = order[window_counts[order] > 0]
        segments = segments.take(valid_idx)
        row_idx = row_idx[valid_idx]
        first = first[valid_idx]
        window_counts = window_counts[valid_idx]

        content = units.content(
            units.offsets[row_idx] + first, window_counts + search.width - 1
        )
        extracted = _build_run_batch(
            _build_location_columns(batch, row_idx, first, window_counts),
            content,
            segments.field("hot_anchor"),
        )
        is_cold = extracted["hot_anchor"].is_null()
        yield [
            segments.field("key").filter(is_cold),
            *extracted.filter(is_cold).columns,
        ]
        if is_cold.false_count:
            yield from _key_hot_segments(search, extracted.filter(pc.invert(is_cold)))


def _key_hot_segments(
    search: RepeatSearch, segments: pa.RecordBatch
) -> Iterator[Columns]:
    """Match within a slice, then key each unmatched run by its first window's hash, salting duplicate keys."""
    repeats, remaining = _match_locally(search, segments)
    doc_ids, _, packed_ranges, *_ = repeats
    arbitrary_keys = mix64((doc_ids.to_numpy() + packed_ranges).view(np.uint64)).view(
        np.int64
    )
    yield [arbitrary_keys, *repeats]

    units = search.units(remaining["content"])
    hashes = hash_windows(units.values(), search.width).view(np.int64)[
        units.offsets[:-1]
    ]
    order = np.argsort(hashes)
    _, copy_counts = runs(hashes[order])
    yield [
        hashes[order] + concat_ranges(np.zeros_like(copy_counts), copy_counts),
        *remaining.take(order).columns,
    ]


def _match_locally(
    search: RepeatSearch, segments: pa.RecordBatch
) -> tuple[Columns, pa.RecordBatch]:
    """Match hot segments within one batch and return the repeats and the unmatched runs of windows."""
    units, (first, window_counts) = search.units(
        segments["content"]
    ), _unpack_window_ranges(segments["place"])
    is_repeat = search.matcher(units.texts, segments["doc_id"].to_numpy(), search.width)
    row_idx = sizes_to_group_ids(window_counts)
    window_idx = concat_ranges(first, window_counts)
    repeats = _build_repeat_columns(
        segments,
        *_merge_consecutive_windows(
            _first_row_per_text(segments)[row_idx[is_repeat]], window_idx[is_repeat]
        ),
    )

    row_idx, starts, counts = _merge_consecutive_windows(
        row_idx[~is_repeat], window_idx[~is_repeat]
    )
    content = units.content(
        units.offsets[row_idx] + starts - first[row_idx], counts + search.width - 1
    )
    return repeats, _build_run_batch(
        _build_location_columns(segments, row_idx, starts, counts),
        content,
        segments["hot_anchor"].take(row_idx),
    )


def _split_hot_segments(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    """Split segments into windows keyed by hash. ``twins`` lists the positions of duplicates within the same text."""
    for batch in slice_batches(batches, "content", SHARD_BYTES):
        units = search.units(batch["content"])
        starts, segment_idx = window_starts(units.offsets, search.width)
        row_idx = _first_row_per_text(batch)[segment_idx]
        window_idx = concat_ranges(*_unpack_window_ranges(batch["place"]))
        hashes = hash_windows(units.values(), search.width).view(np.int64)[starts]
        for chunk in np.array_split(
            np.lexsort((hashes, row_idx)), len(row_idx) // _WINDOWS_PER_BATCH + 1
        ):
            content = units.content(starts[chunk], search.width)
            group_starts, group_sizes = runs(
                row_idx[chunk], content.dictionary_encode().indices.to_numpy()
            )
            duplicates = to_list_array(
                sizes_to_offsets(group_sizes - 1),
                _pack_window_ranges(window_idx[np.delete(chunk, group_starts)], 1),
            )
            distinct_idx = chunk[group_starts]
            location_columns = _build_location_columns(
                batch, row_idx[distinct_idx], window_idx[distinct_idx], 1
            )
            yield [
                hashes[distinct_idx],
                *location_columns,
                content.take(group_starts),
                pa.nulls(len(distinct_idx)),
                duplicates,
            ]


def _match_shards(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    """Match rows sorted by key and document. If a key spans shards, carry its first occurrences into the next shard.

    Windows of hot rows may recur under other keys, so unmatched ones keep their content for a later pass.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content", SHARD_BYTES):
        yield batch.filter(batch["content"].is_null()).select(_RUN_COLUMNS).columns
        is_hot = batch["hot_anchor"].is_valid()
        if is_hot.true_count:
            repeats, remaining = _match_locally(search, batch.filter(is_hot))
            yield from (repeats, remaining.columns)
        shard = pa.concat_batches(
            [*carryover, batch.filter(pc.and_not(batch["content"].is_valid(), is_hot))]
        )
        if not shard.num_rows:
            continue
        is_repeat = search.matcher(
            Texts.of(shard["content"]), shard["doc_id"].to_numpy(), search.width
        )
        first, window_counts = _unpack_window_ranges(shard["place"])
        yield _build_repeat_columns(
            shard,
            *_merge_consecutive_windows(
                sizes_to_group_ids(window_counts)[is_repeat],
                concat_ranges(first, window_counts)[is_repeat],
            ),
        )

        is_full_repeat = np.logical_and.reduceat(
            is_repeat, sizes_to_offsets(window_counts)[:-1]
        )
        keys = shard["key"].to_numpy()
        duplicates = shard["twins"].filter(is_full_repeat)
        yield _build_repeat_columns(
            shard,
            np.repeat(np.flatnonzero(is_full_repeat), list_sizes(duplicates)),
            *_unpack_window_ranges(duplicates.flatten()),
        )
        carryover = [shard.filter(~is_full_repeat & (keys == keys[-1]))]


def _first_row_per_text(batch: pa.RecordBatch) -> np.ndarray:
    """Map each row to the index of the first row in its consecutive run of rows from the same text."""
    return np.repeat(*runs(batch["doc_id"].to_numpy(), batch["version"].to_numpy()))


def _build_run_batch(
    location_columns: Columns, content: pa.Array, hot_anchors: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [*location_columns, content, hot_anchors], names=_RUN_COLUMNS
    )


def _merge_consecutive_windows(
    row_idx: np.ndarray, window_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive windows into runs and return each run's row index, first window and window count."""
    run_starts, counts = runs(row_idx, window_idx - np.arange(len(window_idx)))
    return row_idx[run_starts], window_idx[run_starts], counts


def _build_repeat_columns(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    first: np.ndarray,
    window_counts: np.ndarray,
) -> Columns:
    return [
        *_build_location_columns(batch, row_idx, first, window_counts),
        pa.nulls(len(row_idx)),
        pa.nulls(len(row_idx)),
    ]


def _build_location_columns(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    first: np.ndarray,
    window_counts: np.ndarray | int,
) -> Columns:
    return [
        batch["doc_id"].take(row_idx),
        batch["version"].take(row_idx),
        _pack_window_ranges(first, window_counts),
    ]


def _pack_window_ranges(
    first: np.ndarray, window_counts: np.ndarray | int
) -> np.ndarray:
    return first << _COUNT_BITS | window_counts


def _unpack_window_ranges(packed_ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(packed_ranges.to_numpy(), 1 << _COUNT_BITS)
