"""Compare the hierarchy, connected-component and interval operators with brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from resettle.operators.components import connected_components
from resettle.operators.hierarchy import find_cycles, find_roots, sum_subtrees
from resettle.operators.intervals import count_overlaps
from resettle.runtime import create_local_df
from tests.support import collect_sorted_tuples


@pytest.fixture(params=["broadcast", "shuffled"], autouse=True)
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def parents():
    """Map shuffled node IDs to parents, forming chains, cycles of edge-case lengths with tails, a star and random edges."""
    rng = random.Random(3)
    ids = iter(rng.sample(range(-1000, 10_000), 2000))
    parent_by_node = {}
    for length, root_parent in (300, None), (64, 99_999), (1, None):
        chain = [next(ids) for _ in range(length)]
        parent_by_node |= dict(pairwise([*chain, root_parent]))
    for length, tail_length in (1, 0), (1, 3), (2, 1), (4, 0), (64, 5), (97, 130):
        path = [next(ids) for _ in range(tail_length + length)]
        parent_by_node |= dict(pairwise([*path, path[tail_length]]))
    hub = next(iter(parent_by_node))
    parent_by_node |= {next(ids): hub for _ in range(300)}
    random_nodes = [next(ids) for _ in range(200)]
    return parent_by_node | {
        node: rng.choice([None, *random_nodes]) for node in random_nodes
    }


@pytest.fixture
def nodes(spark, parents):
    return create_local_df(spark, list(parents.items()), "id bigint, parent_id bigint")


def get_node_and_ancestors(parents, node):
    """Return the node followed by its ancestors, without duplicates."""
    visited = {}
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited)


def test_roots_depths_and_paths_match_brute_force(nodes, parents):
    paths = (get_node_and_ancestors(parents, node) for node in sorted(parents))
    expected = [
        (path[0], path[-1], len(path) - 1, ">".join(map(str, reversed(path))))
        for path in paths
        if parents[path[-1]] not in parents
    ]
    assert (
        collect_sorted_tuples(
            find_roots(nodes.selectExpr("*", "string(id) AS name"), "name", ">")
        )
        == expected
    )


def test_cycles_match_brute_force(nodes, parents):
    paths = (get_node_and_ancestors(parents, node) for node in sorted(parents))
    assert collect_sorted_tuples(find_cycles(nodes)) == [
        (path[0], min(path)) for path in paths if parents[path[-1]] == path[0]
    ]


def test_subtree_sums_match_brute_force(nodes, parents):
    sizes, sums = Counter(), Counter()
    for node in parents:
        for subtree_root in get_node_and_ancestors(parents, node):
            sizes[subtree_root] += 1
            sums[subtree_root] += node
    totals_df = sum_subtrees(
        nodes.selectExpr("*", "1L AS n", "id AS total"), ["n", "total"]
    )
    assert collect_sorted_tuples(totals_df) == [
        (node, sizes[node], sums[node]) for node in sorted(parents)
    ]


def test_connected_components_match_brute_force(spark, parents):
    rng = random.Random(5)
    edges = [(a, b) for a, b in parents.items() if b is not None]
    edges += [tuple(rng.sample(range(20_000, 20_600), 2)) for _ in range(400)]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        create_local_df(spark, edges + edges[:50], "a bigint, b bigint")
    )
    assert collect_sorted_tuples(actual_df) == [
        (node, min(component), len(component))
        for node, component in sorted(components.items())
    ]


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(7)
    intervals = []
    for n in range(400):
        start = date(2020, 1, 1) + timedelta(rng.randrange(30))
        owner = rng.choice([1, 1, n % 40])
        intervals.append(
            (
                n,
                owner,
                start,
                rng.choice([None, start, start + timedelta(rng.randrange(5))]),
            )
        )

    def overlaps(a, b):
        return (
            a[0] != b[0]
            and a[1] == b[1]
            and a[2] <= (b[3] or date.max)
            and b[2] <= (a[3] or date.max)
        )

    counts_df = count_overlaps(
        create_local_df(spark, intervals, "id int, owner bigint, a date, z date"),
        "owner",
        "a",
        "z",
    )
    assert collect_sorted_tuples(counts_df, "id", "n_overlaps") == [
        (a[0], sum(overlaps(a, b) for b in intervals)) for a in intervals
    ]
