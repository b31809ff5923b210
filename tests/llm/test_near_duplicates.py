"""Tests for near-duplicate grouping and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import queries, tables
from demandkit.llm.components import EDGE_SCHEMA, connected_components
from demandkit.llm.exact_links import OverlapIndex
from demandkit.llm.lsh_forest import SIGNATURE_SCHEMA, Forest
from demandkit.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from demandkit.llm.shingles import ShingleSets
from tests.comparison import row_multiset
from tests.llm.plain import jaccard_components, shingles_of, find_connected_components
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_sample_rows,
)


def corpus():
    """Build edge cases, a cluster straddling the similarity threshold, a chain of edits and a pair at the threshold."""
    rng = random.Random(5)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randrange(5)) for _ in range(150)
    ]
    boundary_texts = [
        " ".join(f"n{number}" for number in range(size + 4)) for size in (100, 85, 72)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Mixed CASE",
        "mixed case",
        "É",
        "é",
        *variants,
        *chain,
        *boundary_texts,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def expected_groups(rows, threshold_percent):
    components = jaccard_components(rows, threshold_percent)
    return Counter(
        (
            doc_id,
            len(shingles_of(text)),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("block_shingles", [6000, 1_000_000])
def test_groups_match_brute_force(table, block_shingles):
    result_df = group_near_duplicates(
        table(DOCUMENT_SCHEMA, *corpus()), Similarity(85, block_shingles=block_shingles)
    )
    assert row_multiset(result_df) == expected_groups(corpus(), 85)


def make_colliding_documents(words):
    """Generate 40 documents that differ in a trailing serial number but have the same key in every LSH tree."""
    texts = [
        " ".join(words),
        *[" ".join([*words, f"serial{number}"]) for number in range(200)],
    ]
    keys = Forest().sign(ShingleSets.of(pa.array(texts), 5)).field("keys")
    return [text for text, key in zip(texts[1:], keys[1:]) if key == keys[0]][:40]


@pytest.mark.parametrize(("percent", "changed"), [(80, 21), (85, 15)])
def test_merges_dense_clusters_just_above_threshold(table, percent, changed):
    rows, expected = [], Counter()
    for page in range(40):
        words = [f"p{page}w{number}" for number in range(203)]
        edited_words = [f"new{word}" for word in words[:changed]] + words[changed:]
        cluster_rows = list(
            enumerate(
                make_colliding_documents(words)
                + make_colliding_documents(edited_words),
                100 * page,
            )
        )
        rows += cluster_rows
        expected += expected_groups(cluster_rows, percent)
    assert (
        len(rows) == 40 * 80
        and sum(is_representative for *_, is_representative in expected) == 40
    )
    actual = row_multiset(
        group_near_duplicates(table(DOCUMENT_SCHEMA, *rows), Similarity(percent))
    )
    assert sum(is_representative for *_, is_representative in actual) == 40
    assert actual == expected


@pytest.mark.parametrize("pairs", [10, 150])
def test_groups_similar_sketches_with_same_root_across_ranges_and_blocks(
    spark, configure, pairs
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        (doc_id, ([(7, doc_id)], random.Random(doc_id % pairs).randbytes(64)))
        for doc_id in range(2 * pairs)
    ]
    signatures_df = spark.createDataFrame(
        rows, f"doc_id long, signature {SIGNATURE_SCHEMA}"
    )
    clusters_df = Forest().families(signatures_df, 0.8, block_entries=50)
    assert dict(clusters_df.collect()) == {doc_id: doc_id % pairs for doc_id, _ in rows}


def test_near_duplicate_groups_query_matches_reference_without_broadcast(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert row_multiset(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == expected_groups(rows, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    rows = [
        (2, "a text", "a"),
        (2, "a text", "a"),
        (3, "A  text", "b"),
        (None, "a text", "c"),
        (4, None, "d"),
    ]
    assert row_multiset(
        drop_near_duplicates(table(f"{DOCUMENT_SCHEMA}, kept string", *rows))
    ) == Counter([rows[0], *rows[3:]])


def test_connected_components_with_multiple_contraction_rounds(table):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(500, leaf) for leaf in range(400, 460)]
        + [(9000, 9000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1300)) for _ in range(150)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge} - {9000}, edges[:210] + edges[211:]
    )
    assert (
        dict(
            connected_components(
                table(EDGE_SCHEMA, *edges), links_per_task=30
            ).collect()
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from("abcdefgh"), min_size=1), min_size=1, max_size=7),
    st.integers(1, 100),
)
def test_overlap_index_matches_exact_jaccard(shingle_sets, threshold_percent):
    index = OverlapIndex(
        ShingleSets.of(pa.array([" ".join(shingles) for shingles in shingle_sets]), 1)
    )
    for row, shingles in enumerate(shingle_sets):
        expected = [
            100 * len(shingles & other) >= threshold_percent * len(shingles | other)
            for other in shingle_sets
        ]
        assert index.reaches(row, threshold_percent).tolist() == expected


def test_minhash_estimates_are_unbiased_with_binomial_variance():
    rng = random.Random(2)
    originals = [generate_text(rng, 300) for _ in range(300)]
    texts = [
        text
        for original in originals
        for text in (original, replace_random_words(rng, original, 6))
    ]
    minhashes = ShingleSets.of(pa.array(texts), 5).minhashes(256)
    shingle_sets = list(map(shingles_of, texts))
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    z_scores = ((minhashes[::2] == minhashes[1::2]).mean(axis=1) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / 256
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15
