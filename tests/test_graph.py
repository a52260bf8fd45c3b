"""Tests for the iterative graph algorithms."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from cobasket.operators.graph import (
    connected_components,
    dense_core,
    label_communities,
    page_rank,
)
from tests.support.frames import frame, collect_as_dict, make_pairs, rows
from tests.support.work import record_stored_rows

LINKS_SCHEMA = "item_a string, item_b string, weight double"


def test_dense_core_prunes_until_convergence(spark):
    # Pruning cascades: each basket in the chain loses an item when the next basket is removed.
    chain = {f"chain{n}": pair for n, pair in enumerate(pairwise("acdefg"))}
    core = dense_core(
        make_pairs(spark, {"u": "abb", "v": "ab", "w": "aa"} | chain), 1, 2
    )
    assert rows(core) == Counter(
        [("basket", "u", 2), ("basket", "v", 2), ("item", "a", 2), ("item", "b", 2)]
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample([f"n{index:03}" for index in range(100)], 100)
    edges = [
        (a, b, 1.0) for a, b in [*pairwise(chain), ("y", ""), ("x", "y"), ("x", "y")]
    ]
    result = collect_as_dict(
        connected_components(frame(spark, edges, LINKS_SCHEMA)),
        "item",
        "component",
        "size",
    )
    assert result == dict.fromkeys(chain, ("n000", 100)) | dict.fromkeys(
        ["", "x", "y"], ("", 3)
    )


def test_page_rank(spark, limits):
    edges = [("hub", f"n{n}", n + 1.0) for n in range(15)] + [
        ("n1", "n2", 4.0),
        ("", "x", 2.0),
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contributions = {
            item: scores[item] / sum(weights[item].values()) for item in weights
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(contributions[neighbor] * w for neighbor, w in neighbors.items())
            for item, neighbors in weights.items()
        }
    assert collect_as_dict(
        page_rank(frame(spark, edges, LINKS_SCHEMA), 6), "item", "score"
    ) == pytest.approx(scores)


def test_weakly_linked_cliques_form_separate_communities(spark, limits):
    cliques = ["abcdefgh", "mnop", "yz"]
    edges = [(a, b, 0.5) for clique in cliques for a, b in combinations(clique, 2)]
    result = label_communities(
        frame(spark, [*edges, ("a", "m", 0.1), ("p", "y", 0.1)], LINKS_SCHEMA)
    )
    assert collect_as_dict(result, "item", "community", "size") == {
        item: (clique[0], len(clique)) for clique in cliques for item in clique
    }


def test_label_propagation_converges_on_long_chain_and_bipartite_graph(spark):
    rng = random.Random(0)
    edges = [(f"c{n:02}", f"c{n + 1:02}", 1.0) for n in range(70)]
    edges += [
        (f"l{a}", f"r{b}", rng.choice([1.0, 2.0])) for a in range(6) for b in range(6)
    ]
    labels = collect_as_dict(
        label_communities(frame(spark, edges, LINKS_SCHEMA)), "item", "community"
    )
    for item, label in labels.items():
        neighbors = [
            (a if b == item else b, weight) for a, b, weight in edges if item in (a, b)
        ]
        votes = Counter({label: max(weight for _, weight in neighbors)})
        for neighbor, weight in neighbors:
            votes[labels[neighbor]] += weight
        assert votes[label] == max(votes.values())


def test_undirected_edges_are_stored_once(spark, monkeypatch):
    edges = [(a, b, 1.0) for a, b in combinations("abcde", 2)]
    stored_row_counts = record_stored_rows(monkeypatch)
    scores = collect_as_dict(
        page_rank(frame(spark, edges, LINKS_SCHEMA), 1), "item", "score"
    )
    assert scores == pytest.approx(dict.fromkeys("abcde", 0.2))
    assert max(stored_row_counts) == len(edges)
