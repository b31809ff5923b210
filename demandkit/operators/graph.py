"""Graph traversals over a table of directed edges with the ``bigint`` columns ``source`` and ``target``.

Only ``compute_transitive_closure`` builds the transitive closure, which is quadratic for long chains. The other
algorithms use pointer jumping: an edge skips its target whenever that node has a single successor. The edge count never
grows, and every iteration shortens a chain fivefold, so a chain of a thousand edges takes five iterations. Branch nodes
cannot be skipped; an iteration traverses several of them in sequence.

Every iteration is checkpointed to shared storage, so losing an executor recomputes part of one iteration at most. A
checkpoint holds the pending and newly resolved rows; rows resolved earlier are not written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints, stash, stash_flagged
from demandkit.operators.frames import union_by_name
from demandkit.operators.intervals import merge_intervals
from demandkit.operators.joins import lookup_join

# More jumps mean more joins per iteration, but fewer iterations to checkpoint.
_POINTER_JUMPS_PER_ITERATION = 4
_BRANCH_STEPS_PER_ITERATION = 4
_DOUBLINGS_PER_ITERATION = 3

# Most flows reach a sink within a few hops, so take those steps before spending any work on path compression.
_INITIAL_STEPS = 6

# Cycle detection usually converges in a few simple iterations. If not, branching is the cause and lookahead is enabled.
_SIMPLE_ITERATIONS = 4
_LOOKAHEAD = 10

# Upper bound on shortest path length. Paths around a cycle grow with every iteration and are dropped once they exceed it.
_MAX_HOPS = 2**31 - 1

_HAS_SINGLE_SUCCESSOR = "min(target) = max(target)"


def _build_jump_pointers(
    links: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Map each ``target`` to its ``next`` pointer: its only successor, or the node itself if it branches."""
    next_node = F.expr(
        f"CASE WHEN {_HAS_SINGLE_SUCCESSOR} THEN min(target) WHEN count(target) > 0 THEN source END AS next"
    )
    return (
        links.groupBy(*by, "source")
        .agg(next_node, *aggregates)
        .withColumnRenamed("source", "target")
    )


def compute_transitive_closure(links: DataFrame) -> DataFrame:
    """Return a checkpoint of the minimum ``hops`` from each ``source`` to every reachable ``target``, including itself."""
    closure = links.selectExpr(
        "source", "stack(2, source, 0L, target, 1L) AS (target, hops)"
    )
    max_hops, may_grow = 1, True
    while may_grow:
        previous = closure
        for _ in range(_DOUBLINGS_PER_ITERATION):
            extensions = closure.selectExpr(
                "source AS target", "target AS next", "hops AS further"
            )
            joined = lookup_join(
                closure, extensions, ["target"], "left", keyed_like=previous
            )
            by_pair = joined.groupBy(
                "source", F.coalesce("next", "target").alias("target")
            )
            closure = by_pair.agg(F.expr("min(hops + coalesce(further, 0)) AS hops"))
            max_hops = 2 * max_hops
        closure, may_grow = stash_flagged(
            closure.withColumn("farthest", F.col("hops") == max_hops), "farthest"
        )
        delete_checkpoints(previous)
    return closure


def find_reachable_sinks(links: DataFrame) -> DataFrame:
    """Return every sink (``target``) reachable from each source node, with the minimum ``hops`` to it.

    A sink is a node with no outgoing edges. A source that reaches no sink gets one row of nulls.
    """
    sources = links.select("source").distinct()
    flagged = lookup_join(
        links,
        sources.selectExpr("source AS target", "true AS goes_on"),
        ["target"],
        "left",
    )
    state = stash(
        flagged.selectExpr(
            "source", "target", "goes_on IS NULL AS complete", "1L AS hops"
        )
    )
    complete_paths = state.filter("complete")
    has_new_paths = True
    while has_new_paths:
        partial_paths = state.filter("NOT complete AND source <> target")
        state, has_new_paths = stash_flagged(
            _extend_paths(partial_paths, complete_paths), "complete"
        )
        complete_paths = complete_paths.unionByName(state.filter("complete"))
    shortest_paths = complete_paths.groupBy("source", "target").agg(
        F.min("hops").cast("int").alias("hops")
    )
    return sources.join(shortest_paths, "source", "left")


def _extend_paths(partial_paths: DataFrame, complete_paths: DataFrame) -> DataFrame:
    """Return the partial paths left after pointer jumping, plus the complete paths that are new or shorter than before.

    A partial path is extended with the complete paths of each node it visits, and dropped if no partial path continues it.
    """
    pointers = _build_jump_pointers(
        partial_paths,
        [],
        F.expr(f"if({_HAS_SINGLE_SUCCESSOR}, min(hops), 0) AS further"),
    )
    sink_paths = complete_paths.selectExpr(
        "source AS target", "target AS next", "hops AS further", "true AS arrives"
    )
    extensions = sink_paths.unionByName(pointers.withColumn("arrives", F.lit(False)))
    extended = partial_paths
    for _ in range(_POINTER_JUMPS_PER_ITERATION):
        extended = lookup_join(
            extended, extensions, ["target"], "left", keyed_like=partial_paths
        ).selectExpr(
            "source",
            "coalesce(next, target) AS target",
            "coalesce(arrives, complete) AS complete",
            "hops + coalesce(further, 0) AS hops",
        )

    def keep_shortest(paths: DataFrame) -> DataFrame:
        by_path = paths.filter(f"hops <= {_MAX_HOPS}").groupBy(
            "source", "target", "complete"
        )
        return by_path.agg(F.min("hops").alias("hops"))

    # Also propagate complete paths back to upstream branch nodes. Zero-length edges preserve the original paths.
    branch_nodes = pointers.filter("next = target").selectExpr("target AS source")
    branch_edges = lookup_join(
        partial_paths, branch_nodes, ["source"], "left_semi"
    ).select("target", "source", "hops")
    reverse_edges = branch_edges.union(
        pointers.selectExpr("target", "target", "0L")
    ).toDF("source", "before", "further")
    for _ in range(_BRANCH_STEPS_PER_ITERATION - 1):
        extended = lookup_join(
            keep_shortest(extended),
            reverse_edges,
            ["source"],
            "left",
            F.col("complete"),
            partial_paths,
        ).selectExpr(
            "coalesce(before, source) AS source",
            "target",
            "complete",
            "hops + coalesce(further, 0) AS hops",
        )
    previous = complete_paths.selectExpr("source", "target", "hops AS before")
    return lookup_join(
        keep_shortest(extended),
        previous,
        ["source", "target"],
        "left_anti",
        F.expr("before <= hops"),
        partial_paths,
    )


def _propagate_labels(state: DataFrame, lookahead: int) -> DataFrame:
    """Propagate each target's minimum label to its incoming edges and advance them. At a sink, the target becomes null.

    Each node's label is first computed ``lookahead`` edges ahead, which carries it across that many branch nodes.
    """

    def build_pointers(links: DataFrame) -> DataFrame:
        return _build_jump_pointers(
            links, ["forward"], F.min("label").alias("next_label")
        )

    def follow_pointers(links: DataFrame, pointers: DataFrame) -> DataFrame:
        return lookup_join(
            links, pointers, ["forward", "target"], "left", keyed_like=state
        ).selectExpr(
            "forward",
            "source",
            "next AS target",
            "least(label, next_label) AS label",
            "changed OR (next_label < label) IS TRUE OR (target IS NOT NULL AND next IS NULL) AS changed",
        )

    next_state, pointers = state.withColumn("changed", F.lit(False)), build_pointers(
        state
    )
    for _ in range(lookahead):
        pointers = build_pointers(follow_pointers(next_state, pointers))
    for _ in range(_POINTER_JUMPS_PER_ITERATION):
        next_state = follow_pointers(next_state, pointers)
    return next_state


def _compute_min_reachable_labels(links: DataFrame) -> DataFrame:
    """Return the minimum downstream (``ahead``) and upstream (``behind``) label of nodes with a cycle in both directions.

    A node's label is the hash of its id. The hash is one-to-one for a ``bigint``, and it avoids slow convergence when
    ids increase along a chain.
    """
    label_sql = "least(xxhash64(source), xxhash64(target)) AS label"
    state = links.selectExpr("true AS forward", "source", "target", label_sql).union(
        links.selectExpr("false", "target", "source", label_sql)
    )
    iteration, changed = 0, True
    while changed:
        previous, iteration = state, iteration + 1
        lookahead = 0 if iteration <= _SIMPLE_ITERATIONS else _LOOKAHEAD
        state, changed = stash_flagged(_propagate_labels(state, lookahead), "changed")
        delete_checkpoints(previous)
    return (
        state.groupBy(F.col("source").alias("node"))
        .agg(
            F.expr("min(label) FILTER (WHERE forward) AS ahead"),
            F.expr("min(label) FILTER (WHERE NOT forward) AS behind"),
            F.expr("count(target) FILTER (WHERE forward) AS open_ahead"),
            F.expr("count(target) FILTER (WHERE NOT forward) AS open_behind"),
        )
        .filter("open_ahead > 0 AND open_behind > 0")
        .select("node", "ahead", "behind")
    )


def find_cycle_edges(links: DataFrame) -> DataFrame:
    """Return edges between distinct nodes of a strongly connected component, with an arbitrary component id as ``loop``.

    Nodes in a component share their minimum downstream and upstream labels, so an edge whose endpoints differ in either
    is not on a cycle. Nodes whose two labels are equal form exactly that label's component. The remaining edges, now
    split into much smaller subgraphs, are searched again.
    """
    cycle_edges = []
    unresolved = links.select("source", "target").filter("source <> target")
    has_unresolved = True
    while has_unresolved:
        labels = _compute_min_reachable_labels(unresolved)
        labeled = lookup_join(
            unresolved, labels.withColumnRenamed("node", "source"), ["source"]
        )
        target_labels = labels.toDF("target", "_ahead", "_behind")
        labels_match = F.expr("least(ahead = _ahead, behind = _behind)")
        matched = lookup_join(
            labeled,
            target_labels,
            ["target"],
            "left_semi",
            labels_match,
            keyed_like=unresolved,
        )
        matched, has_unresolved = stash_flagged(
            matched.withColumn("undecided", F.expr("ahead <> behind")), "undecided"
        )
        cycle_edges.append(
            matched.filter("NOT undecided").selectExpr(
                "source", "target", "ahead AS loop"
            )
        )
        unresolved = matched.filter("undecided").select("source", "target")
    return union_by_name(cycle_edges)


def find_cyclic_components(links: DataFrame) -> DataFrame:
    """Return every ``node`` on a cycle, with its component's smallest node (``cycle_id``) and ``cycle_size``."""
    cycle_nodes = find_cycle_edges(links).selectExpr("source AS node", "loop")
    self_loops = links.filter("source = target").selectExpr("source AS node")
    members = (
        union_by_name([cycle_nodes, self_loops])
        .groupBy("node")
        .agg(F.expr("coalesce(max(loop), xxhash64(node)) AS loop"))
    )
    components = members.groupBy("loop").agg(
        F.min("node").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    return lookup_join(members, components, ["loop"]).drop("loop")


def remove_cycle_edges(links: DataFrame) -> DataFrame:
    """Return the edges that are not on a cycle, preserving all columns."""
    return links.filter("source <> target").join(
        find_cycle_edges(links), ["source", "target"], "left_anti"
    )


def propagate_to_sinks(flows: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate amounts through an acyclic graph until all of them have reached sinks.

    Flows and the result have ``origin`` (any ``bigint`` tag, or null), ``node`` and ``amount``. Edges have a
    ``share``, which sums to 1 per source. Flows with the same origin are merged when they meet at a node.

    If each edge is reachable from only one origin, the edges may include that ``origin``. They are then pruned
    if all of its flows reach sinks in the first iteration.
    """
    flows = flows.selectExpr(
        "true AS parcel", "bigint(origin) AS source", "node AS target", "amount"
    )
    targets = flows.select("target").union(links.select("target"))
    checkpoint, has_pending = stash_flagged(
        _distribute_amounts(flows, links, _INITIAL_STEPS, targets), "under_way"
    )
    completed = [checkpoint.filter("NOT under_way")]
    flows = checkpoint.filter("under_way").drop("under_way")
    if has_pending and "origin" in links.columns:
        links = lookup_join(
            links,
            flows.selectExpr("source AS origin").distinct(),
            ["origin"],
            "left_semi",
        )
        links = stash(links.select("source", "target", "share"))
    state = flows.union(links.selectExpr("false", "source", "target", "share"))
    while has_pending:
        checkpoint, has_pending = stash_flagged(
            _run_propagation_iteration(state), "under_way"
        )
        completed.append(checkpoint.filter("parcel AND NOT under_way"))
        state = checkpoint.filter("under_way OR NOT parcel").drop("under_way")
    by_sink = union_by_name(completed).groupBy(
        F.col("source").alias("origin"), F.col("target").alias("node")
    )
    return by_sink.agg(F.sum("amount").alias("amount"))


def _distribute_amounts(
    flows: DataFrame, links: DataFrame, steps: int, keyed_like: DataFrame
) -> DataFrame:
    """Split each flow across its outgoing edges ``steps`` times. ``under_way`` flags flows that moved in the last step."""
    outgoing_edges = links.selectExpr("source AS target", "target AS next", "share")
    amount = F.expr("sum(amount * coalesce(share, 1)) AS amount")
    for _ in range(steps):
        joined = lookup_join(
            flows, outgoing_edges, ["target"], "left", keyed_like=keyed_like
        )
        grouped = joined.groupBy(
            "parcel", "source", F.coalesce("next", "target").alias("target")
        )
        flows = grouped.agg(amount, F.expr("count(next) > 0 AS under_way"))
    return flows


def _run_propagation_iteration(state: DataFrame) -> DataFrame:
    """Distribute the flows for several steps, then apply pointer jumping to both flows and edges."""
    links = state.filter("NOT parcel")
    flows = _distribute_amounts(
        state.filter("parcel"),
        links.withColumnRenamed("amount", "share"),
        _BRANCH_STEPS_PER_ITERATION,
        state,
    )
    next_state = flows.drop("under_way").unionByName(links)
    pointers = _build_jump_pointers(links, [])
    for _ in range(_POINTER_JUMPS_PER_ITERATION):
        next_state = lookup_join(
            next_state, pointers, ["target"], "left", keyed_like=state
        ).selectExpr(
            "parcel",
            "source",
            "coalesce(next, target) AS target",
            "amount",
            "parcel AND next IS NOT NULL AS under_way",
        )
    return next_state


def propagate_to_sinks_temporal(flows: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate flows like :func:`propagate_to_sinks`, with separate, time-varying edges for each ``origin``.

    Flows and edges are valid from ``first_dt`` to ``last_dt`` and have a ``target``, a ``share`` and a ``label``. If a
    source has edges, their shares sum to 1 on every day, and ``forks`` is true on days with multiple edges.

    A flow's interval is split only at the date boundaries of an edge it traverses, and it takes that edge's label unless
    null. A flow completes at a sink or on an edge with a null target. The result holds the completed flows.
    """
    group_keys = ["origin", "target", "label", "first_dt", "last_dt"]
    completed, has_pending = [], True
    while has_pending:
        if completed:
            links = _compress_temporal_paths(links, flows)
        propagated = flows
        for _ in range(_BRANCH_STEPS_PER_ITERATION):
            propagated = (
                _traverse_temporal_edges(propagated, links, flows)
                .groupBy(*group_keys)
                .agg(F.sum("share").alias("share"))
            )
        checkpoint, has_pending = stash_flagged(
            propagated.withColumn("under_way", F.isnotnull("target")), "under_way"
        )
        completed.append(checkpoint.filter("NOT under_way"))
        flows = checkpoint.filter("under_way")
    return union_by_name(completed).drop("target", "under_way")


def _compress_temporal_paths(links: DataFrame, flows: DataFrame) -> DataFrame:
    """Compress and checkpoint the edges that the flows may still need. Pointer jumping stops at branch nodes."""
    date_ranges = flows.groupBy("origin").agg(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")
    )
    compressed = relevant_edges = stash(
        _join_overlapping_intervals(links, date_ranges, ["origin"], "inner", links)
    )
    branch_pointers = merge_intervals(
        relevant_edges.filter("forks"), ["origin", "source"]
    ).withColumn("target", F.col("source"))
    pointers = stash(
        relevant_edges.filter("NOT forks").unionByName(
            branch_pointers, allowMissingColumns=True
        )
    )
    for _ in range(_POINTER_JUMPS_PER_ITERATION):
        compressed = _traverse_temporal_edges(compressed, pointers, relevant_edges)
    checkpoint = stash(compressed)
    delete_checkpoints(relevant_edges, pointers)
    return checkpoint


def _traverse_temporal_edges(
    rows: DataFrame, links: DataFrame, keyed_like: DataFrame
) -> DataFrame:
    """Advance flows or edges one hop along the outgoing edges of their targets."""
    outgoing_edges = links.selectExpr(
        "origin",
        "source AS target",
        "first_dt",
        "last_dt",
        "target AS _next",
        "share AS _share",
        "label AS _label",
    )
    updates = {
        "target": F.col("_next"),
        "share": F.expr("share * coalesce(_share, 1)"),
        "label": F.coalesce("_label", "label"),
    }
    joined = _join_overlapping_intervals(
        rows, outgoing_edges, ["origin", "target"], "left", keyed_like
    )
    return joined.withColumns(updates).drop("_next", "_share", "_label")


def _join_overlapping_intervals(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    keyed_like: DataFrame,
) -> DataFrame:
    """Join overlapping intervals and clip each pair to its intersection."""
    table = table.withColumnsRenamed({"first_dt": "_first", "last_dt": "_last"})
    joined = lookup_join(
        rows,
        table,
        keys,
        how,
        F.expr("_first <= last_dt AND _last >= first_dt"),
        keyed_like,
    )
    intersection = {
        "first_dt": F.greatest("first_dt", "_first"),
        "last_dt": F.least("last_dt", "_last"),
    }
    return joined.withColumns(intersection).drop("_first", "_last")
