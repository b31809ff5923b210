"""Term extraction, discriminative vocabulary selection and TF-IDF vectorisation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.block_max import SparseRows
from demandkit.llm.tables import checkpoint_and_cleanup
from demandkit.llm.tasks import Columns, map_slices
from demandkit.llm.texts import Texts, WordSpans

# Longer words also emit a prefix stem of this length ("insul-"), so that inflections and compounds match. A stem shared
# by several distinct words in a text also emits a "varied" stem ("insul+"), which a single word cannot match by chance.
STEM_LENGTH = 5

_OUTER_PUNCTUATION = "«»“”„‘’‚‹›¿¡…–—。，、！？ "
# Minimum number of positive examples and minimum odds ratio for a term to be selected.
_MIN_OCCURRENCES = 2
_MIN_ODDS_RATIO = 8
# Allowed share of false positives among selected terms. Varied stems rarely match by chance, so their limit is higher.
_FALSE_DISCOVERY_RATE = 0.2
_VARIED_FALSE_DISCOVERY_RATE = 0.5


class TermCounts(NamedTuple):
    """Sparse term frequencies for a batch of texts, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, column: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
        """Count the lowercased words and stems in each full text, restricted to ``vocabulary`` if given."""
        texts = Texts.of(column).lower_ascii()
        data = texts.data
        words = WordSpans.of(
            texts,
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 128),
        )
        codes, unique_words = words.coded()
        unique_words = pc.utf8_trim(
            pc.utf8_lower(unique_words.cast(pa.large_string())), _OUTER_PUNCTUATION
        )
        long_words = pc.if_else(
            pc.greater(pc.utf8_length(unique_words), STEM_LENGTH), unique_words, None
        )
        stems = [
            pc.utf8_replace_slice(long_words, STEM_LENGTH, 2**31, suffix)
            for suffix in "-+"
        ]
        forms = pa.concat_arrays([unique_words, *stems])
        if vocabulary is None:
            vocabulary = pc.unique(forms).drop_null()

        term_ids = (
            pc.index_in(forms, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(3, -1)
            .take(codes, axis=1)
        )
        form_idx, word_idx = np.nonzero(term_ids >= 0)
        rows = np.searchsorted(words.offsets, word_idx, "right") - 1
        pairs, first_idx, pair_idx, counts = np.unique(
            rows << 32 | term_ids[form_idx, word_idx],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )

        word_ids = unique_words.dictionary_encode().indices.to_numpy()[codes[word_idx]]
        is_varied = np.bincount(pair_idx, word_ids != word_ids[first_idx][pair_idx]) > 0
        is_present = is_varied | (form_idx[first_idx] < len(stems))
        return cls(
            *np.divmod(pairs[is_present], 1 << 32), counts[is_present], vocabulary
        )

    def tf_idf(self, idf: np.ndarray, num_texts: int) -> SparseRows:
        """Return L2-normalised TF-IDF vectors with sublinear TF. A text without terms gets an empty vector."""
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        norms = np.sqrt(np.bincount(self.rows, weights**2))
        return SparseRows(
            self.terms,
            weights / norms[self.rows],
            np.searchsorted(self.rows, np.arange(num_texts + 1)),
        )


def select_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the terms in ``text`` that are strongly associated with ``label`` 1, most significant first.

    P-values come from the Chernoff bound on each term's count, and the Benjamini-Hochberg procedure sets the cutoff.
    Varied stems are few and are tested as a separate family, so a handful of examples can make one significant.
    """

    def count_terms(batch: pa.RecordBatch) -> Columns:
        rows, terms, _, vocabulary = TermCounts.of(batch["text"])
        positive_terms = terms[batch["label"].to_numpy()[rows] == 1]
        return [
            vocabulary,
            *(
                np.bincount(ids, minlength=len(vocabulary))
                for ids in (terms, positive_terms)
            ),
        ]

    batch_counts = map_slices(
        examples.select("text", "label"),
        count_terms,
        "term string, seen long, positive long",
    )
    sums = [F.sum(name).alias(name) for name in ("seen", "positive")]
    totals = checkpoint_and_cleanup(
        batch_counts.groupBy("term")
        .agg(*sums)
        .filter(F.col("seen") >= _MIN_OCCURRENCES)
    )
    terms = _select_significant_terms(totals, max_terms)
    delete_checkpoints(totals)
    return pa.array(terms, pa.large_string())


def _select_significant_terms(totals: DataFrame, max_terms: int) -> list[str]:
    pos = F.col("positive")
    neg = F.col("seen") - F.col("positive")
    is_varied = F.col("term").endswith("+")
    families = [
        (~is_varied, _FALSE_DISCOVERY_RATE),
        (is_varied, _VARIED_FALSE_DISCOVERY_RATE),
    ]
    counts = [
        F.count_if(in_family & (pos >= _MIN_OCCURRENCES)) for in_family, _ in families
    ]
    total_count, positive_count, *family_sizes = totals.agg(
        F.sum("seen"), F.sum("positive"), *counts
    ).first()
    if not any(family_sizes):
        return []

    prior = positive_count / (total_count + 1)
    divergence = _kl_divergence_term(pos, F.col("seen") * prior) + _kl_divergence_term(
        neg, F.col("seen") * (1 - prior)
    )
    candidates = totals.filter(
        (pos >= _MIN_OCCURRENCES) & (pos * (1 - prior) >= _MIN_ODDS_RATIO * neg * prior)
    )
    scored, selected = candidates.select((-divergence).alias("log_chance"), "term"), []
    for (in_family, max_fdr), num_tests in zip(families, family_sizes):
        top_terms = (
            scored.filter(in_family).orderBy("log_chance", "term").take(max_terms)
        )
        expected_false_positives = (
            np.exp([row.log_chance for row in top_terms]) * num_tests
        )
        significant_idx = np.flatnonzero(
            expected_false_positives <= max_fdr * np.arange(1, len(top_terms) + 1)
        )
        selected += top_terms[: significant_idx.max(initial=-1) + 1]
    return [row.term for row in sorted(selected)[:max_terms]]


def compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all rows."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        term_ids, doc_counts = np.unique(
            TermCounts.of(batch["text"], vocabulary).terms, return_counts=True
        )
        # A sentinel id one past the last term holds the total document count.
        return [np.append(term_ids, len(vocabulary)), np.append(doc_counts, len(batch))]

    frequencies = np.zeros(len(vocabulary) + 1)
    batch_counts = map_slices(
        texts.select("text"), count_documents, "term int, documents long"
    )
    for term_id, doc_count in batch_counts.groupBy("term").sum("documents").collect():
        frequencies[term_id] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _kl_divergence_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
