"""Tests for exact top-k vector search."""

import math
import random
from collections import Counter
from itertools import zip_longest

import numpy as np
import pytest

from demandkit.llm import kd_tree, queries
from demandkit.llm.vector_search import top_k
from tests.comparison import row_multiset
from tests.llm.samples import read_sample_rows

SCORES = {
    "inner_product": lambda a, b: sum(x * y for x, y in zip(a, b)),
    "euclidean": lambda a, b: -sum(
        (x - y) ** 2 for x, y in zip_longest(a, b, fillvalue=0)
    ),
}


def brute_force_top_k(vectors, query_vectors, k, metric="inner_product"):
    expected = Counter()
    for query_id, query in query_vectors:
        ranked = sorted(
            (-SCORES[metric](query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return expected


@pytest.mark.parametrize("metric", SCORES)
@pytest.mark.parametrize("k", [7, 500])
def test_search_matches_brute_force_with_ties_and_edge_cases(table, metric, k):
    rng = random.Random(k)
    vectors = [
        (vec_id, [rng.randint(-3, 3) for _ in range(3)]) for vec_id in range(200)
    ]
    vectors += [(vec_id, [3, 3, 3]) for vec_id in [*range(200, 300), 201]] + [
        (300, []),
        (310, [1]),
        (320, [0, 0, 0]),
    ]
    query_vectors = [row for row in vectors if row[0] % 10 == 0] + [
        (400, [1, 2, 3, 4, 5])
    ]
    invalid_rows = [(None, [9, 9, 9]), (500, None), (510, [9, None, 9])]
    schema = "vec_id long, embedding array<int>"
    vectors_df = table(schema, *vectors, *invalid_rows).selectExpr(
        "*", "'clash' AS shard", "0 AS score"
    )
    result_df = top_k(
        vectors_df,
        table(schema, *query_vectors, query_vectors[0], *invalid_rows),
        k,
        metric,
        shard_values=250,
        leaf_size=4,
    )
    assert row_multiset(result_df) == brute_force_top_k(
        vectors, query_vectors, k, metric
    )


def test_preserves_large_integer_precision_and_excludes_non_finite_vectors(table):
    int_vectors = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    int_df = table("vec_id long, embedding array<long>", *int_vectors)
    assert row_multiset(top_k(int_df, int_df, 2)) == brute_force_top_k(
        int_vectors, int_vectors, 2
    )
    float_df = table(
        "vec_id long, embedding array<double>",
        (1, [0.5]),
        (2, [0.25]),
        (3, [math.nan]),
        (4, [-math.inf]),
    )
    assert row_multiset(top_k(float_df, float_df, 3)) == Counter(
        [(1, 1, 2, 0.125), (2, 1, 1, 0.125)]
    )


def test_bounding_boxes_and_score_thresholds_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    pair_counts = []
    score_fn = kd_tree._scores
    monkeypatch.setattr(
        kd_tree,
        "_scores",
        lambda a, b, metric: pair_counts.append(len(a) * len(b))
        or score_fn(a, b, metric),
    )
    tree = kd_tree.KDTree(np.arange(len(points)), points, 32)
    tree.search(np.arange(50), points[:50], np.full(50, -np.inf), 5, "euclidean")
    assert 0 < sum(pair_counts) < 0.02 * 50 * len(points)
    pair_counts.clear()
    tree.search(np.arange(50), points[:50] + 100, np.full(50, -1.0), 5, "euclidean")
    assert not pair_counts


def test_query_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(64 * component) for component in vector])
        for vec_id, vector in rows
    ]
    query_vectors = [row for row in vectors if row[0] % 20 == 0]
    assert row_multiset(
        queries.nearest_vectors(spark, sample_dir)
    ) == brute_force_top_k(vectors, query_vectors, 20)
