"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.hierarchy import find_roots
from resettle.operators.joins import lookup_join
from resettle.operators.keys import ForeignKey, MissingKeyPolicy, remap_foreign_keys
from resettle.runtime import materialize, materialize_with_counts


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size)`` for each node in the edges ``(a, b)``, ignoring self-loops.

    ``component`` is the minimum id in the node's component. Each iteration links every node to its
    lowest neighbour and contracts the resulting trees into their roots. The edges between trees form
    the next, smaller graph. Every two iterations at least halve the node count, regardless of topology,
    and neighbours are only aggregated, never collected into adjacency lists.
    """
    root_mappings: list[DataFrame] = []
    while True:
        edges, counts = materialize_with_counts(
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct(),
            "links",
            n="true",
        )
        if root_mappings and not counts["n"]:
            break
        endpoints = edges.selectExpr("stack(2, a, b, b, NULL) AS (id, lower)")
        parents = materialize(
            endpoints.groupBy("id").agg(F.expr("min(lower) AS parent_id")), "hooks"
        )
        root_mapping = find_roots(parents).selectExpr(
            "id AS old_id", "root_id AS new_id"
        )
        root_mappings.append(root_mapping)
        edges = remap_foreign_keys(
            edges, ForeignKey("a", root_mapping), ForeignKey("b", root_mapping)
        )

    labels = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        labels = remap_foreign_keys(
            previous_mapping, ForeignKey("new_id", labels, MissingKeyPolicy.KEEP)
        )
    members = materialize(
        labels.selectExpr("old_id AS id", "new_id AS component"), "components"
    )
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(members, sizes, "component").select("id", "component", "size")
