"""Product replacement chains built from the life-cycle table, ignoring scope, dates and period type."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import run_concurrently, stash, tidies_up
from demandkit.operators import graph
from demandkit.operators.frames import union_by_name
from demandkit.operators.joins import null_safe_join


def build_successor_edges(life: DataFrame) -> DataFrame:
    """Build one edge per product and successor. Its ``weight`` is the maximum positive share, defaulting to 1."""
    edges = life.selectExpr(
        "product_id AS source", "product_successor_id AS target", "relation_share"
    )
    weight = F.expr(
        "coalesce(max(relation_share) FILTER (WHERE relation_share > 0), 1) AS weight"
    )
    return stash(
        edges.dropna(subset=["source", "target"])
        .groupBy("source", "target")
        .agg(weight)
    )


@tidies_up
def final_successors(life: DataFrame) -> DataFrame:
    """Map each replaced product to all reachable terminal successors, or to null if it only leads to cycles."""
    return graph.find_reachable_sinks(build_successor_edges(life)).toDF(
        "product_id", "final_product_id", "hops"
    )


@tidies_up
def successor_cycles(life: DataFrame) -> DataFrame:
    """Return the products in successor cycles, grouped by strongly connected component."""
    return graph.find_cyclic_components(build_successor_edges(life)).withColumnRenamed(
        "node", "product_id"
    )


def handover_shares(life: DataFrame) -> DataFrame:
    """Return the edges that are not part of a cycle, each with its ``share`` of the source product's volume."""
    edges = graph.remove_cycle_edges(build_successor_edges(life))
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    return stash(
        null_safe_join(edges, totals, ["source"]).selectExpr(
            "source", "target", "weight / total AS share"
        )
    )


@tidies_up
def transfer_demand(
    life: DataFrame, sales: DataFrame, quantity: str = "shipments_qty"
) -> DataFrame:
    """Propagate demand to terminal products, returning their positive sales (``own_qty``) and ``inherited_qty``."""
    positive_qty = F.sum(F.greatest(quantity, F.lit(0.0))).alias("own_qty")
    product_sales = (
        sales.filter("product_id IS NOT NULL")
        .groupBy(F.col("product_id").alias("node"))
        .agg(positive_qty)
    )
    # Cycle detection runs as a series of small jobs, so scan the sales concurrently to keep the cluster busy.
    edges, own_demand = run_concurrently(
        life.sparkSession,
        call,
        [partial(handover_shares, life), partial(stash, product_sales)],
    )

    replaced = edges.selectExpr("source AS node")
    demand_to_transfer = own_demand.join(replaced, "node", "left_semi").selectExpr(
        "NULL AS origin", "node", "own_qty AS amount"
    )
    inherited_demand = graph.propagate_to_sinks(demand_to_transfer, edges).selectExpr(
        "node", "amount AS inherited_qty"
    )

    combined = union_by_name(
        [
            own_demand,
            inherited_demand,
            edges.selectExpr("target AS node"),
            replaced.withColumn("replaced", F.lit(True)),
        ]
    )
    return (
        combined.groupBy(F.col("node").alias("product_id"))
        .agg(
            F.expr("coalesce(sum(own_qty), 0) AS own_qty"),
            F.expr("coalesce(sum(inherited_qty), 0) AS inherited_qty"),
            F.count("replaced").alias("links_out"),
        )
        .filter("links_out = 0")
        .drop("links_out")
    )
