"""Tests for successor graph edge cases, compared against recursive SQL."""

import random
from itertools import pairwise, permutations, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandkit.operators import graph
from demandkit.queries.catalogue import all_queries, equivalent_sql
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    rng = random.Random(3)
    topologies = {
        "chain": list(pairwise(range(60))),
        "loop with a tail and an exit": [*pairwise([*range(9), 2]), (5, 20), (20, 21)],
        "loops in a row": [
            (0, 1),
            (1, 0),
            (1, 2),
            (2, 3),
            (3, 4),
            (4, 3),
            (4, 5),
            (5, 5),
        ],
        "self-link with an exit": [(0, 0), (0, 1)],
        "diamonds": [
            (n + a, n + b)
            for n in range(0, 12, 3)
            for a, b in [(0, 1), (0, 2), (1, 3), (2, 3)]
        ],
        "long and short way": [*pairwise(range(12)), (1, 10)],
        "hub": [*product(range(1, 9), [0]), *product([0], range(10, 15))],
        "everything replaces everything": list(permutations(range(5), 2)),
        "random": [(rng.randrange(40), rng.randrange(50)) for _ in range(60)],
    }
    edges = [
        (100 * i + a, 100 * i + b)
        for i, topology in enumerate(topologies.values())
        for a, b in topology
    ]
    shares = [rng.choice([None, -1.0, 0.25, 1.5]) for _ in edges]
    sources, targets = zip(*edges)

    data_dir = tmp_path_factory.mktemp("tangled")
    product_life = {
        "product_id": sources,
        "product_successor_id": targets,
        "relation_share": shares,
    }
    pq.write_table(pa.table(product_life), data_dir / "product_life.parquet")
    sales = {
        "product_id": sources[::2],
        "shipments_qty": [rng.uniform(-2, 9) for _ in sources[::2]],
    }
    pq.write_table(pa.table(sales), data_dir / "sell_out.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["final_successors", "successor_cycles", "successor_demand_transfer"]
)
def test_successor_queries_match_sql_on_complex_graphs(spark, tangled_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, tangled_dir), equivalent_sql(name), tangled_dir
    )


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the number of rows checkpointed in each iteration of a graph traversal."""
    row_counts = []
    original_stash_flagged = graph.stash_flagged

    def checkpoint_and_count(df, flag):
        checkpoint_df, flagged = original_stash_flagged(df, flag)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df, flagged

    monkeypatch.setattr(graph, "stash_flagged", checkpoint_and_count)
    return row_counts


def test_long_chain_converges_in_few_iterations_with_rows_bounded_by_edge_count(
    spark, pass_sizes
):
    sinks_df = graph.find_reachable_sinks(
        spark.range(3000).selectExpr("id AS source", "id + 1 AS target")
    )
    assert sinks_df.filter("target = 3000 AND hops = 3000 - source").count() == 3000
    assert len(pass_sizes) <= 6 and max(pass_sizes) <= 3000


def test_branching_chain_converges_in_few_iterations_and_checkpoints_resolved_rows_once(
    table, pass_sizes
):
    edges = [
        (2 * level + a, 2 * level + 2 + b)
        for level in range(24)
        for a, b in product(range(2), repeat=2)
    ]
    sinks_df = graph.find_reachable_sinks(table("source bigint, target bigint", *edges))
    assert (
        sinks_df.filter("target >= 48 AND hops = 24 - source DIV 2").count()
        == sinks_df.count()
        == 96
    )
    assert len(pass_sizes) <= 8 and sum(pass_sizes) <= 96 + 92 * len(pass_sizes)
    pass_sizes.clear()
    assert (
        graph.find_cyclic_components(
            table("source bigint, target bigint", *edges)
        ).isEmpty()
        and len(pass_sizes) <= 8
    )


def test_propagation_along_long_path_prunes_edges_of_other_origins(spark, pass_sizes):
    single_hop_df = spark.range(1000, 3000).selectExpr(
        "id AS origin", "id AS source", "-id AS target", "1D AS share"
    )
    edges_df = single_hop_df.union(
        spark.range(60).selectExpr("0L", "id", "id + 1", "1D")
    )
    amounts_df = edges_df.filter("source IN (0, 1000)").selectExpr(
        "origin", "source AS node", "2D AS amount"
    )
    assert sorted(graph.propagate_to_sinks(amounts_df, edges_df).collect()) == [
        (0, 60, 2),
        (1000, -1000, 2),
    ]
    assert len(pass_sizes) <= 4 and max(pass_sizes) <= 61
