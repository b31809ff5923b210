"""Near-duplicate detection: generate MinHash candidates with an LSH forest, then verify them on full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.exact_links import BLOCK_SHINGLES, find_exact_components
from demandkit.llm.lsh_forest import SIGNATURE_SCHEMA, Forest
from demandkit.llm.shingles import ShingleSets
from demandkit.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    join_lookup,
    checkpoint_and_cleanup,
)
from demandkit.llm.tasks import Columns, map_slices, with_computed_columns


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5
    forest: Forest = Forest()
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Similarity needs a percentage from 1 to 100 and shingles of at least one word"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Identical
    shingle sets are indexed in the LSH forest only once. Candidates are grouped into families, and all matches
    within a family are found by exact comparison.

    Null texts and texts without words match nothing. Neither does a row with a null id, which is kept with a null
    component. Duplicate rows get identical results; different texts that share an id may merge their components.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles) if shingles else None
            for shingles in shingle_sets.to_arrow().to_pylist()
        ]
        return [
            batch["doc_id"],
            shingle_sets.sizes,
            digests,
            similarity.forest.sign(shingle_sets),
        ]

    def compute_shingle_sets(column: pa.Array) -> Columns:
        shingle_sets = ShingleSets.of(column, similarity.shingle_words)
        return [shingle_sets.sizes, shingle_sets.to_arrow()]

    signatures = checkpoint_and_cleanup(
        map_slices(
            texts,
            compute_signatures,
            f"doc_id long, n_shingles long, digest binary, signature {SIGNATURE_SCHEMA}",
        )
    )
    distinct_sets = (
        signatures.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
    )
    families = similarity.forest.families(distinct_sets, similarity.percent / 100)

    candidates = texts.join(
        broadcast_if_small(families.toDF("doc_id", "family")), "doc_id"
    ).distinct()
    candidates = with_computed_columns(
        candidates,
        "text",
        compute_shingle_sets,
        "n_shingles long, shingles binary",
        keep_source=False,
    )
    candidates = checkpoint_and_cleanup(candidates, families)
    verified_components = find_exact_components(
        candidates, similarity.percent, similarity.block_shingles
    )

    labelled_sets = distinct_sets.join(
        verified_components.toDF("doc_id", "component"), "doc_id", "left"
    )
    duplicate_sets = labelled_sets.filter("copies > 1 OR component IS NOT NULL")
    component_lookup = checkpoint_and_cleanup(
        duplicate_sets.selectExpr("digest", "coalesce(component, doc_id) AS component"),
        candidates,
        verified_components,
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
    )
    return join_lookup(signatures.drop("signature"), component_lookup, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates`, with all columns. Duplicate rows are returned once."""
    groups = group_near_duplicates(docs, similarity).filter(F.col("doc_id").isNotNull())
    status_by_id = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = checkpoint_and_cleanup(status_by_id.filter("NOT kept OR rows > 1"))
    unflagged_docs = docs.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    ids_to_deduplicate = flagged_ids.filter("kept").select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unflagged_docs
    return unflagged_docs.union(
        docs.join(broadcast_if_small(ids_to_deduplicate), "doc_id").dropDuplicates(
            ["doc_id", "text"]
        )
    )
