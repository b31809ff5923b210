"""Tests for line-level and document-level quality filters."""

import random
from collections import Counter

from demandkit.llm import queries
from demandkit.llm.quality import QualityRules, assess_quality
from tests.comparison import row_multiset
from tests.llm.plain import compute_text_metrics
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(table):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a b\n\na b\n \n \na b\r\n#*$%&|<>!",
        "x " * 8,
        "x " * 9,
        generate_text(rng, 60_000, 3),
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "a\n", "🙂\t"], [9, 2, 2, 1], k=rng.randrange(80))
        )
        for _ in range(60)
    ]
    result_df = assess_quality(
        table(
            f"{DOCUMENT_SCHEMA}, KEPT string, line int",
            *[(None, text, "clash", 1) for text in texts],
        )
    )
    assert row_multiset(result_df, "text", "line", *MEASURES) == Counter(
        (text, 1, *compute_text_metrics(text)) for text in texts
    )
    for row in result_df.collect():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.lost_share <= 0.5)


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold(table):
    rng = random.Random(1)
    body = f"{generate_text(rng, 60)}\n\n{generate_text(rng, 45)}"
    bad_lines = [
        "Home | News | Sport",
        "Skip to content",
        "We use cookies.",
        "BUY!! NOW!! CHEAP!!",
        "no sentence ends here",
    ]
    rows = [
        (1, body),
        (2, "\n".join([*bad_lines[:2], body, *bad_lines[2:]])),
        (3, "\n".join([generate_text(rng, 9), *bad_lines])),
    ]
    results = assess_quality(table(DOCUMENT_SCHEMA, *rows)).orderBy("doc_id").collect()
    assert [(row.kept, row.base_failed) for row in results] == [
        (True, False),
        (True, False),
        (False, False),
    ]
    assert results[0].clean_text == results[1].clean_text == body
    assert (
        results[1].n_navigation_lines,
        results[1].n_boilerplate_lines,
        results[1].n_punctuation_lines,
    ) == (2, 1, 2)

    lenient_result = assess_quality(
        table(DOCUMENT_SCHEMA, rows[2]),
        QualityRules(max_lost_share=0.9, boilerplate_phrases=()),
    ).first()
    assert lenient_result.kept and "cookies" in lenient_result.clean_text


def test_query_matches_labels_without_python_udfs_or_shuffles(spark, larger_sample_dir):
    quality_df = queries.quality_verdicts(spark, larger_sample_dir)
    passed_by_id = dict(quality_df.select("doc_id", "kept").collect())
    texts = dict(read_sample_rows(larger_sample_dir, "documents", "doc_id", "text"))
    labels = read_sample_rows(larger_sample_dir, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, passed_by_id[doc_id])
        for doc_id, label in labels
        if len(texts[doc_id].split()) >= 20
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
