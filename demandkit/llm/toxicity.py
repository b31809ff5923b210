"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, while similarity over all words is dominated by topic and language. Texts are therefore
compared only on discriminative terms learned from the examples. Cosine similarity ignores what share of a text these
terms make up, so votes are scaled by term density to keep one incidental match in a long text from deciding the score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.arrays import to_list_array, list_sizes, sizes_to_offsets
from demandkit.llm.block_max import BlockMaxIndex, SparseRows
from demandkit.llm.shingles import ShingleSets
from demandkit.llm.tables import select_id_and_text, checkpoint_and_cleanup
from demandkit.llm.tasks import Columns, map_slices, with_computed_columns
from demandkit.llm.terms import TermCounts, compute_idf, select_terms
from demandkit.llm.texts import Texts
from demandkit.operators.frames import small_table

_OUTPUT_SCHEMA = "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>, terms array<string>"
# Lower bound on the cosine distance in the vote weight, similarity / distance.
_MIN_DISTANCE = 0.1
# Number of MinHash values over five-word shingles. Examples that share any of them are treated as near-duplicates.
_NUM_DEDUP_HASHES = 4
# Density is vocabulary terms per 100 bytes. This is added to each text's length to avoid inflating it for short texts.
_PADDING_BYTES = 300
_RIDGE_PENALTY = 0.1


class Neighbours(NamedTuple):
    """Each text's nearest examples and their similarities, most similar first. Unused slots have similarity 0."""

    examples: np.ndarray
    similarities: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the logistic regression coefficients (``curve``) that map their votes to a probability."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int
    curve: np.ndarray

    def nearest(self, vectors: SparseRows, skip_own: bool = False) -> Neighbours:
        """Find the ``k`` nearest examples for each vector. ``skip_own`` excludes example ``i`` for vector ``i``."""
        sizes = np.diff(vectors.offsets)
        neighbours = Neighbours(
            np.zeros((len(sizes), self.k), np.int64), np.zeros((len(sizes), self.k))
        )
        for row in np.flatnonzero(sizes):
            examples, similarities = self.index.search(
                *vectors.row(row), self.k + skip_own
            )
            top_idx = np.flatnonzero(examples != (row if skip_own else -1))[: self.k]
            neighbours.examples[row, : len(top_idx)] = examples[top_idx]
            neighbours.similarities[row, : len(top_idx)] = similarities[top_idx]
        return neighbours

    def votes(self, neighbours: Neighbours, density: np.ndarray) -> np.ndarray:
        """Return features per text: an intercept and ``log1p`` of the weighted clean and toxic votes."""
        row, rank = np.nonzero(neighbours.similarities)
        similarities = neighbours.similarities[row, rank]
        labels = self.example_labels[neighbours.examples[row, rank]]
        votes = np.zeros((len(neighbours.examples), 2))
        np.add.at(
            votes,
            (row, labels),
            similarities / np.maximum(1 - similarities, _MIN_DISTANCE),
        )
        return np.column_stack(
            [np.ones(len(votes)), np.log1p(votes * density[:, None])]
        )

    def judge(self, column: pa.Array) -> Columns:
        """Return the score, evidence and matched vocabulary terms for each text."""
        vectors, density = _vectorise(column, self.vocabulary, self.idf)
        neighbours = self.nearest(vectors)
        is_match = neighbours.similarities > 0
        examples = neighbours.examples[is_match]
        fields = [
            self.example_ids[examples],
            self.example_labels[examples],
            neighbours.similarities[is_match],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "similarity"])
        return [
            _sigmoid(self.votes(neighbours, density) @ self.curve),
            to_list_array(sizes_to_offsets(is_match.sum(axis=1)), evidence),
            to_list_array(vectors.offsets, self.vocabulary.take(vectors.terms)),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Model size is bounded by ``max_examples`` documents, sampled by id hash, and ``max_terms`` terms. Near-duplicates
    are removed so that a repeated text cannot make its harmless words look toxic. Document frequencies are computed
    over all of ``docs``. The logistic regression is fitted on leave-one-out votes.

    Null labels and ids are ignored, and an id with both labels is toxic. Without examples, every score is below 0.5.
    """
    texts = select_id_and_text(docs)
    sample = _sample_examples(texts, labels, max_examples)
    examples = _deduplicate_examples(sample)
    vocabulary = select_terms(examples, max_terms)
    idf = compute_idf(texts, vocabulary)

    def vectorise(column: pa.Array) -> Columns:
        (terms, weights, offsets), density = _vectorise(column, vocabulary, idf)
        return [to_list_array(offsets, terms), to_list_array(offsets, weights), density]

    schema = "terms array<int>, weights array<double>, density double"
    table = (
        with_computed_columns(examples, "text", vectorise, schema, keep_source=False)
        .toArrow()
        .sort_by("doc_id")
    )
    delete_checkpoints(sample)
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    vectors = SparseRows(
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        sizes_to_offsets(list_sizes(terms)),
    )
    ids = table["doc_id"].to_numpy()
    targets = table["label"].to_numpy()
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(vocabulary)),
        ids,
        targets,
        k,
        np.zeros(3),
    )
    features = model.votes(
        model.nearest(vectors, skip_own=True), table["density"].to_numpy()
    )
    return replace(model, curve=_fit_logistic_regression(features, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is toxic), ``evidence`` and the matched ``terms``.

    The evidence lists the nearest examples with their labels and similarities. Texts with no vocabulary terms,
    including null and empty texts, have no evidence and get the baseline score learned from such examples. Scores
    depend only on the text, so ids, duplicates and other columns have no effect. Empty input returns no rows.
    """
    return with_computed_columns(docs, "text", model.judge, _OUTPUT_SCHEMA)


def _vectorise(
    column: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    counts = TermCounts.of(column, vocabulary)
    padded_sizes = np.diff(Texts.of(column).offsets) + _PADDING_BYTES
    return (
        counts.tf_idf(idf, len(column)),
        100 * np.bincount(counts.rows, counts.counts, len(column)) / padded_sizes,
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS INT) AS label").filter(
        "label IN (0, 1)"
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return checkpoint_and_cleanup(
        texts.join(F.broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, keeping examples that have the lowest id for all of their MinHash values."""

    def compute_keys(batch: pa.RecordBatch) -> Columns:
        keys = (
            ShingleSets.of(batch["text"], 5).minhashes(_NUM_DEDUP_HASHES).view(np.int64)
        )
        keys ^= batch["label"].to_numpy()[:, None]
        return [np.repeat(batch["doc_id"].to_numpy(), _NUM_DEDUP_HASHES), keys.ravel()]

    min_ids = (
        map_slices(examples, compute_keys, "doc_id long, key long")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    retained_ids = (
        min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == _NUM_DEDUP_HASHES)
        .select("doc_id")
        .collect()
    )
    return examples.join(
        F.broadcast(small_table(examples.sparkSession, retained_ids, "doc_id long")),
        "doc_id",
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method. A pseudo-example with no votes keeps the baseline score defined."""
    features = np.vstack([features, [1, 0, 0]])
    labels = np.append(labels, 0.1)
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - scores) - _RIDGE_PENALTY * coefficients
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
