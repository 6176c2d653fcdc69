"""Cycle-safe traversal of parent-child hierarchies of any depth.

All traversals use pointer jumping: each iteration self-joins a table of partial paths, at least doubling
the distance covered. A chain of a million edges takes twenty iterations, each holding at most one row
per node. Paths converge near the roots and skew the join keys, so the joins are salted lookups.

Every function takes nodes with a unique ``id`` and a nullable ``parent_id``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.runtime import fits_broadcast, materialize_with_counts


def find_roots(
    nodes: DataFrame, label_col: str | None = None, separator: str = " / "
) -> DataFrame:
    """Return ``(id, root_id, depth)`` for each node that reaches a root (a node with a null or unknown parent).

    Nodes in or below a cycle have no root and are omitted. If ``label_col`` is given, ``path`` concatenates
    that column, which must be non-null, from the root down to the node.
    """
    initial_exprs = ["id", "parent_id AS next", "id AS root_id", "0L AS depth"]
    update_exprs = {
        "root_id": "coalesce(ahead.root_id, root_id)",
        "depth": "depth + coalesce(ahead.depth + 1, 0)",
    }
    if label_col:
        # Filter out rootless nodes first, since the path string would keep doubling around a cycle.
        rooted = nodes.join(find_roots(nodes), "id", "left_semi")
        nodes = rooted.withColumn("path", F.concat(F.lit(separator), label_col))
        initial_exprs.append("path")
        update_exprs["path"] = "concat(coalesce(ahead.path, ''), path)"

    active = nodes.selectExpr(*initial_exprs)
    resolved: list[DataFrame] = []
    while True:
        known_paths = reduce(DataFrame.union, resolved, active)
        paths, counts = materialize_with_counts(
            _jump_pointers(active, known_paths, update_exprs),
            "roots",
            arrived="next IS NULL",
            walking="next IS NOT NULL",
        )
        resolved.append(paths.filter("next IS NULL"))
        active = paths.filter("next IS NOT NULL")
        # As long as any path can still reach a root, each iteration resolves at least the closest one.
        if not counts["walking"] or not counts["arrived"]:
            break
    roots = reduce(DataFrame.union, resolved).drop("next")
    return (
        roots.withColumn("path", F.substr("path", F.lit(len(separator) + 1)))
        if label_col
        else roots
    )


def find_cycles(nodes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, ring_id)`` for each node in a cycle, where ``ring_id`` is the cycle's minimum id.

    ``within`` lists columns that identify independent graphs, so that they can be processed together.

    Each iteration prunes nodes whose path has terminated and nodes that no path points to. Once nothing
    is pruned, only cycles remain, and once no path finds a lower id, every cycle has been fully traversed.
    """
    paths = nodes.filter("parent_id IS NOT NULL").selectExpr(
        *within, "id", "parent_id AS next", "id AS ring_id"
    )
    update_exprs = {"ring_id": "least(ring_id, ahead.ring_id)"}
    previous_count = None
    while True:
        referenced = paths.join(
            paths.selectExpr(*within, "next AS id").distinct(),
            [*within, "id"],
            "left_semi",
        )
        extended = _jump_pointers(
            referenced.selectExpr("*", "ring_id AS was"), paths, update_exprs, within
        ).filter("next IS NOT NULL")
        materialized, counts = materialize_with_counts(
            extended, "rings", remaining="true", lowered="ring_id <> was"
        )
        paths = materialized.drop("was")
        if counts["remaining"] in (0, previous_count) and not counts["lowered"]:
            return paths.drop("next")
        previous_count = counts["remaining"]


def sum_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``id`` and the sum of each measure over the node and all its descendants.

    Nodes in a cycle are descendants of each other, so they share the same totals, which cover the cycle
    and every subtree attached to it.
    """
    # Break each cycle into a star rooted at its minimum id, which turns the graph into a forest.
    with_cycle_ids = nodes.join(find_cycles(nodes), "id", "left")
    forest = with_cycle_ids.selectExpr(
        "id", "if(ring_id IS NULL, parent_id, nullif(ring_id, id)) AS next", *measures
    )
    totals = _sum_acyclic_subtrees(forest, measures).withColumnRenamed("id", "head")
    return lookup_join(
        with_cycle_ids.selectExpr("id", "coalesce(ring_id, id) AS head"), totals, "head"
    ).drop("head")


def _sum_acyclic_subtrees(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up measures in a forest. Each iteration adds a node's sum over k levels to its ancestor k levels up."""
    dtypes = dict(sums.dtypes)
    sum_exprs = [
        F.expr(f"CAST(sum({name}) AS {dtypes[name]}) AS {name}") for name in measures
    ]
    while True:
        sums, counts = materialize_with_counts(
            sums, "branches", walking="next IS NOT NULL"
        )
        if not counts["walking"]:
            return sums.drop("next")
        update_exprs = {"stops": "if(ahead IS NULL, stops, array_append(stops, next))"}
        paths = _jump_pointers(
            sums.selectExpr("*", "array(id) AS stops"),
            sums.select("id", "next"),
            update_exprs,
        )
        contributions = paths.selectExpr(
            "explode(stops) AS id", "id AS sender", "next", *measures
        )
        sums = contributions.groupBy("id").agg(
            F.expr("max(if(sender = id, next, NULL)) AS next"), *sum_exprs
        )


def _jump_pointers(
    paths: DataFrame,
    known_paths: DataFrame,
    update_exprs: dict[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Extend each path with the entry in ``known_paths`` that starts at its ``next`` node.

    ``update_exprs`` maps each updated column to SQL in which ``ahead`` is the matched entry or null. A
    lookup small enough to broadcast is joined three times, which needs no shuffle and saves iterations.
    """
    updates = {"next": "ahead.next", **update_exprs}
    join_keys = [*within, "next"]
    select_exprs = [f"{updates.get(name, name)} AS {name}" for name in paths.columns]
    next_paths = known_paths.selectExpr(*within, "id AS next", "struct(*) AS ahead")
    if not fits_broadcast(next_paths):
        return lookup_join(paths, next_paths, join_keys).selectExpr(*select_exprs)
    for _ in range(3):
        paths = paths.join(next_paths, join_keys, "left").selectExpr(*select_exprs)
    return paths
