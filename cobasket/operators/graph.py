"""Iterative algorithms on the basket-item graph and the item co-occurrence graph."""

from __future__ import annotations

from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, greatest, least, lit

from cobasket.plans.partitioning import task_count
from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.plans.skew import Lookup, find_keys_above, pinned_join
from cobasket.validation import require_at_least, require_fraction

# Number of iterations chained in one plan before the lineage is truncated.
_CHECKPOINT_INTERVAL = 5


def dense_core(pairs: DataFrame, larger_than: int, min_support: int) -> DataFrame:
    """Return ``(side, node, degree)`` for the baskets and items of the dense core.

    The core is the largest set of pairs in which every basket has more than ``larger_than`` items
    and every item is in at least ``min_support`` baskets. The two filters alternate until one
    removes no rows. Baskets and items must have a common type.
    """
    require_at_least(0, larger_than=larger_than)
    require_at_least(1, min_support=min_support)
    thresholds = {"basket": larger_than, "item": min_support - 1}

    def prune(df: DataFrame, side: str) -> Snapshot:
        return snapshot(
            find_keys_above(df, [side], thresholds[side]), pairs=F.sum("row_count")
        )

    pairs = pairs.select("basket", "item")
    edges = snapshot(
        pairs.distinct().join(prune(pairs, "basket").frame, "basket", "left_semi")
    )
    active_nodes = {"item": prune(edges.frame, "item")}
    for side, other in cycle([("basket", "item"), ("item", "basket")]):
        active_edges = edges.frame.join(active_nodes[other].frame, other, "left_semi")
        if 2 * (active_nodes[other].metrics["pairs"] or 0) < edges.rows:
            previous_edges = edges
            edges = snapshot(active_edges)
            previous_edges.discard()
            active_edges = edges.frame
        previous_nodes, active_nodes[side] = active_nodes.get(side), prune(
            active_edges, side
        )
        if previous_nodes is not None:
            previous_nodes.discard()
        # The pair counts of the two sides match only when this iteration removed no pairs.
        if active_nodes[side].metrics["pairs"] == active_nodes[other].metrics["pairs"]:
            break

    baskets, items = (
        active_nodes[side].frame.select(lit(side), side, "row_count")
        for side in ("basket", "item")
    )
    return baskets.union(items).toDF("side", "node", "degree")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, component, size)`` from ``(item_a, item_b)`` links.

    Each component is identified by its smallest item. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which need O(log^2 n) iterations regardless of graph diameter
    and never collect a node's adjacency list.
    """
    edges = snapshot(
        links.selectExpr(
            "greatest(item_a, item_b) AS child", "least(item_a, item_b) AS parent"
        )
        .filter("child <> parent")
        .distinct()
    )
    # No step adds edges, so a small graph need not be written as many tiny files each time.
    num_partitions = task_count(links.sparkSession, 2 * edges.rows)

    def coalesce_and_snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
        return snapshot(df.coalesce(num_partitions), **metrics)

    degree = F.count("*").alias("row_count")
    while True:
        neighbours = edges.frame.selectExpr(
            "stack(2, child, parent, parent, child) AS (node, next)"
        )
        # In a star, a node either has a smaller node as its only neighbour or has no smaller one.
        nodes = Lookup.of(
            neighbours.groupBy("node").agg(
                F.min(least("node", "next")).alias("least"), degree
            ),
            "node",
            coalesce_and_snapshot,
            unsettled=expr("count_if(least < node AND row_count > 1)"),
        )
        if not nodes.table.metrics["unsettled"]:
            members = nodes.table.frame.selectExpr("node AS item", "least AS label")
            return _name_groups_by_min_item(members, "component")

        large_star = coalesce_and_snapshot(
            nodes.join(neighbours.filter("next > node"), "next")
            .selectExpr("next AS child", "least AS parent")
            .distinct()
        )
        by_child = large_star.frame.groupBy("child").agg(
            F.min("parent").alias("least"), degree
        )
        min_parents = Lookup.of(by_child, "child", coalesce_and_snapshot)
        previous_edges = edges
        edges = coalesce_and_snapshot(
            min_parents.join(large_star.frame, "parent")
            .selectExpr("if(parent = least, child, parent) AS child", "least AS parent")
            .distinct()
        )
        for table in (previous_edges, nodes.table, large_star, min_parents.table):
            table.discard()


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank as ``(item, score)`` from undirected ``(item_a, item_b, weight)`` links."""
    require_at_least(0, iterations=iterations)
    require_fraction(damping=damping)
    nodes, edges = _assign_node_ids(links)
    uniform = 1 / max(nodes.rows, 1)
    transitions = edges.selectExpr("node", "next", "weight / strength AS share")
    scores = nodes.frame.select("node", lit(uniform).alias("score"))
    score = ((1 - damping) * uniform + damping * expr("sum(score * share)")).alias(
        "score"
    )
    with pinned_join(transitions, "node", "next") as join_edges:
        for step in range(1, iterations + 1):
            scores = join_edges(scores).groupBy(col("next").alias("node")).agg(score)
            if step % _CHECKPOINT_INTERVAL == 0 or step == iterations:
                scores = materialize(scores)
    return nodes.frame.join(scores, "node").select("item", "score")


def label_communities(links: DataFrame) -> DataFrame:
    """Return ``(item, community, size)`` from undirected ``(item_a, item_b, weight)`` links.

    Runs weighted label propagation to convergence. Each item proposes the label with the highest
    total weight among its neighbours. It also votes for its current label with its maximum edge
    weight. Ties go to the label that originated at the item with the higher weighted degree.

    Updating neighbours simultaneously could make labels oscillate indefinitely. Each step therefore
    orders the items randomly and applies an update only if its gain stays positive regardless of
    earlier updates, so the intra-community weight increases with every step. Each community is
    identified by its smallest item.
    """
    # Integer sums do not depend on evaluation order, which keeps ties reproducible.
    weight = greatest(ceil(col("weight") * 1e6), lit(1))
    nodes, edges = _assign_node_ids(
        links.filter("item_a <> item_b").withColumn("weight", weight)
    )
    self_votes = nodes.frame.selectExpr("node", "node AS next", "strongest AS weight")
    votes = self_votes.union(edges.select(self_votes.columns))
    labels = nodes.frame.selectExpr("node", "node AS label")
    proposals = None
    with pinned_join(votes, "node", "next") as join_edges:
        for step in count():
            previous_proposals = proposals
            proposals = snapshot(
                _propose_label_updates(join_edges(labels)),
                open=expr("count_if(wish <> label)"),
            )
            if previous_proposals is not None:
                previous_proposals.discard()
            if not proposals.metrics["open"]:
                break
            neighbour_updates = join_edges(proposals.frame.filter("wish <> label"))
            labels = _apply_safe_label_updates(proposals.frame, neighbour_updates, step)
    return _name_groups_by_min_item(
        materialize(nodes.frame.join(proposals.frame, "node")), "community"
    )


def _propose_label_updates(votes: DataFrame) -> DataFrame:
    """Return ``(node, label, wish, gain)``, where ``wish`` is the node's proposed label.

    ``gain`` is the resulting increase in edge weight to neighbours with the same label.
    """
    return (
        votes.groupBy("next", "label")
        .agg(
            expr("-sum(weight) AS rank"),
            expr("sum(if(node = next, 0, weight)) AS pull"),
            expr("max(node = next) AS is_own"),
        )
        .groupBy("next")
        .agg(
            expr("min((rank, label, pull)) AS best"),
            expr("max(if(is_own, (label, pull), NULL)) AS own"),
        )
        .selectExpr(
            "next AS node",
            "own.label",
            "best.label AS wish",
            "best.pull - own.pull AS gain",
        )
    )


def _apply_safe_label_updates(
    proposals: DataFrame, neighbour_updates: DataFrame, step: int
) -> DataFrame:
    """Return the next ``(node, label)``, applying only the updates with a guaranteed gain.

    ``neighbour_updates`` has one row per pending update and neighbour ``next``. A neighbour ordered
    earlier reduces a node's gain if it leaves the node's proposed label or adopts its current one.
    """
    earlier_updates = neighbour_updates.filter(
        f"xxhash64({step}, node) < xxhash64({step}, next)"
    )
    pending_updates = proposals.filter("wish <> label")
    max_losses = (
        earlier_updates.selectExpr(
            "next AS node", "weight", "label AS leaves", "wish AS joins"
        )
        .join(pending_updates, "node")
        .groupBy("node")
        .agg(expr("sum(weight * (int(leaves = wish) + int(joins = label))) AS risk"))
    )
    next_label = "if(gain > coalesce(risk, 0), wish, label) AS label"
    return proposals.join(max_losses, "node", "left").selectExpr("node", next_label)


def _assign_node_ids(links: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Assign node ids by descending weighted degree, so iterations join and shuffle plain longs.

    Returns ``(item, node, strength, strongest)`` with the sum and maximum of each item's edge
    weights, and ``(node, next, weight, strength)`` for both directions of each link.
    """
    links = materialize(links.select("item_a", "item_b", "weight"))
    endpoints = links.selectExpr("stack(2, item_a, item_b) AS item", "weight")
    totals = endpoints.groupBy("item").agg(
        F.sum("weight").alias("strength"), F.max("weight").alias("strongest")
    )
    numbered = number_rows(materialize(totals), [], [desc("strength"), "item"])
    nodes = snapshot(
        numbered.selectExpr("item", "position AS node", "strength", "strongest")
    )
    for side in "ab":
        columns = f"item_{side}", side, f"strength_{side}"
        links = links.join(nodes.frame.drop("strongest").toDF(*columns), f"item_{side}")
    return nodes, materialize(links.drop("item_a", "item_b")).selectExpr(
        "stack(2, a, b, weight, strength_a, b, a, weight, strength_b)"
        " AS (node, next, weight, strength)"
    )


def _name_groups_by_min_item(members: DataFrame, id_col: str) -> DataFrame:
    """Convert ``(item, label)`` to ``(item, <id_col>, size)``; a group's id is its smallest item."""
    groups = members.groupBy("label").agg(
        F.min("item").alias(id_col), F.count("*").alias("size")
    )
    group_lookup = Lookup.of(groups.withColumn("row_count", col("size")), "label")
    return group_lookup.join(members, "item").select("item", id_col, "size")
