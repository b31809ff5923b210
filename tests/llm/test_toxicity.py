"""Tests for nearest-neighbour toxicity scoring and the block-max index."""

import random

import numpy as np
import pyarrow as pa
import pytest

from demandkit.llm import queries
from demandkit.llm.arrays import sizes_to_offsets
from demandkit.llm.block_max import BlockMaxIndex, SparseRows
from demandkit.llm.terms import TermCounts
from demandkit.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_sample_rows,
)

# Insults made up for the test.
INSULTS = ["blorf", "snarg", "Ülk", "grub"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 5, 400])
def test_block_max_index_matches_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (300, 12)) * (rng.random((300, 12)) < 0.2)
    sparse = SparseRows(
        np.nonzero(dense)[1],
        dense[dense > 0].astype(float),
        sizes_to_offsets((dense > 0).sum(axis=1)),
    )
    index = BlockMaxIndex(sparse, 12, block_size=4)
    for query_id, dot_products in enumerate(dense[:60] @ dense.T):
        expected_ids = [
            row_id
            for row_id in np.argsort(-dot_products, stable=True)[:k]
            if dot_products[row_id]
        ]
        actual_ids, scores = index.search(*sparse.row(query_id), k)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_detects_insults_at_any_position_without_bias_from_near_duplicates(table):
    rng = random.Random(8)
    benign_text = " ".join(f"topic{i}" for i in range(200))
    texts = [
        generate_text(rng, 60) + " " + " ".join(rng.sample(INSULTS, 2) * (doc_id < 40))
        for doc_id in range(300)
    ]
    texts += [
        replace_random_words(rng, benign_text, 1) + " blorf snarg" for _ in range(60)
    ]
    labels = [(doc_id, int(not 40 <= doc_id < 300)) for doc_id in range(360)]
    labels += [(None, 1), (50, None), (0, 0), (999, 1)]
    model = fit_toxicity(
        table(DOCUMENT_SCHEMA, *enumerate(texts), (0, texts[0]), (None, None)),
        table(LABEL_SCHEMA, *labels),
    )

    long_text = generate_text(rng, 200_000)
    toxic = ["“ÜLK,” you GRUB!", long_text + " blorf snarg" * 2000]
    clean = [benign_text, long_text, *EDGE_CASE_TEXTS]
    test_df = table(
        f"{DOCUMENT_SCHEMA}, score string",
        *[(None, text, "clash") for text in 2 * toxic + clean],
    )
    results = score_toxicity(test_df, model).collect()
    assert len(results) == 2 * len(toxic) + len(clean)
    for row in results:
        assert row.score > 0.5 if row.text in toxic else row.score < 0.05
        assert row.text == long_text or [example.toxic for example in row.evidence] == [
            1
        ] * 10 * (row.text in toxic)


def test_stem_variant_term_requires_distinct_word_forms_in_same_text():
    texts = pa.array(
        ["Blorfing blorfed, BLORFED", "blorfäd “BLORFÄD” blorf", None, "", "blorfing"]
    )
    rows, terms, counts, vocabulary = TermCounts.of(texts)
    term_counts = dict(
        zip(zip(rows.tolist(), vocabulary.take(terms).to_pylist()), counts.tolist())
    )
    assert {key: count for key, count in term_counts.items() if key[1][-1] in "-+"} == {
        (0, "blorf-"): 3,
        (0, "blorf+"): 3,
        (1, "blorf-"): 2,
        (4, "blorf-"): 1,
    }
    assert TermCounts.of(
        texts, pa.array(["blorf+"], pa.large_string())
    ).rows.tolist() == [0]
    assert TermCounts.of(texts[2:4]).rows.tolist() == []


def test_model_without_labels_predicts_non_toxic(table):
    docs_df = table(DOCUMENT_SCHEMA, (1, "some text"))
    assert (
        0
        < score_toxicity(docs_df, fit_toxicity(docs_df, table(LABEL_SCHEMA)))
        .first()
        .score
        < 0.5
    )


def test_held_out_accuracy_and_calibration(spark, largest_sample_dir):
    held_out_df = queries.toxicity_scores(spark, largest_sample_dir).filter("held_out")
    scores = dict(held_out_df.select("doc_id", "score").collect())
    labels = read_sample_rows(largest_sample_dir, "labels", "doc_id", "toxic")
    y_score, y_true = np.array(
        [(scores[doc_id], label) for doc_id, label in labels if doc_id in scores]
    ).T
    assert (y_score[y_true == 1] >= 0.5).mean() > 0.9 and (
        y_score[y_true == 0] < 0.5
    ).mean() > 0.98
    assert (
        np.mean((y_score - y_true) ** 2) < 0.02
        and abs(y_score.mean() - y_true.mean()) < 0.02
    )
