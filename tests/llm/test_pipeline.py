"""Tests for the corpus pipeline and for behaviour shared by all corpus queries."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from demandkit.execution import get_checkpoint_dir
from demandkit.llm import queries
from tests.comparison import row_multiset
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, generate_text

QUERIES = [
    queries.packed_pieces,
    queries.sentencepiece_ids,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.page_texts,
    queries.nearest_vectors,
    queries.token_counts,
    queries.repeated_bytes,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", QUERIES[:-1], ids=lambda query: query.__name__)
def test_query_leaves_no_unreferenced_checkpoints(spark, sample_dir, query):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing = set(checkpoint_dir.glob("stash-*"))
    input_files = "\n".join(query(spark, sample_dir).inputFiles())
    assert [
        path.name
        for path in set(checkpoint_dir.glob("stash-*")) - existing
        if path.name not in input_files
    ] == []


def test_each_stage_removes_only_its_target_content(spark, table, tmp_path):
    rng = random.Random(6)
    passage = generate_text(rng, 63)
    clean = {doc_id: generate_text(rng, 90) for doc_id in range(150)}
    clean |= {
        150: f"{generate_text(rng, 45)} {passage}",
        151: generate_text(rng, 40_000),
    }
    # The insults are made up for the test.
    toxic = {
        doc_id: f"{generate_text(rng, 45)} blorf snarg." for doc_id in range(200, 230)
    }
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, " | ".join(generate_text(rng, 40).split())], 300)
    )
    duplicates = {400: clean[0], 401: replace_random_words(rng, clean[1], 1)}
    trimmed = {500: generate_text(rng, 90), 501: generate_text(rng, 45)}
    untrimmed = {
        500: f"Home | News | Sport\n{trimmed[500]}",
        501: f"{passage} {trimmed[501]}",
    }

    texts = (
        clean
        | toxic
        | low_quality
        | duplicates
        | untrimmed
        | {None: generate_text(rng, 90)}
    )
    rows = [
        (doc_id, text, None, len(text or ""), 0.9, "clash")
        for doc_id, text in [*texts.items(), (2, clean[2])]
    ]
    docs_df = table(
        "doc_id long, text string, lang string, n_chars long, score double, row string",
        *rows,
    )
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(120), *range(200, 220)]
    ]
    table("doc_id long, toxic int", *labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    expected_dtypes = docs_df.dtypes
    expected_ids = Counter(row[0] for row in rows)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, [*duplicates, 2], []]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df, expected_ids = spark.read.parquet(
            str(tmp_path / name)
        ), expected_ids - Counter(list(dropped_ids))
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(row.doc_id for row in docs_df.collect()) == expected_ids
        ), name

    expected = clean | trimmed | {None: texts[None]}
    assert row_multiset(docs_df) == Counter(
        (doc_id, text, None, len(text), 0.9, "clash")
        for doc_id, text in expected.items()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect()
    } == set(expected)
