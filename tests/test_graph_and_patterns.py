"""Test graph and pattern mining operators on cases the sample data lacks: long chains, hubs and large itemsets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from basketweave.operators import graph, patterns
from basketweave.operators.top_pairs import top_pairs
from tests.helpers import assert_same_rows, make_baskets, make_counts, collect_rows


def make_links(spark, edges):
    return make_counts(spark, *((min(edge), max(edge), 3) for edge in edges))


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample([f"c{n:03}" for n in range(150)], 150)
    spokes = [f"h{n:03}" for n in range(100)]
    edges = make_links(
        spark, [*pairwise(chain), *(("hub", spoke) for spoke in spokes), ("x", "y")]
    )
    expected = (
        dict.fromkeys(chain, "c000")
        | dict.fromkeys([*spokes, "hub"], "h000")
        | {"x": "x", "y": "x"}
    )
    assert collect_rows(graph.connected_components(edges)) == sorted(expected.items())


def test_label_propagation_converges_on_single_edge(spark):
    assert collect_rows(graph.communities(make_links(spark, ["ab"]), iterations=3)) == [
        ("a", "a", 2),
        ("b", "a", 2),
    ]


def test_random_walk_advances_one_hop_per_iteration(spark):
    walk = collect_rows(
        graph.random_walk(
            make_links(spark, [*pairwise("abcdef"), "xy"]), "a", iterations=3
        )
    )
    assert [(item, hops) for item, _, hops in walk] == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert sum(score for _, score, _ in walk) == pytest.approx(1)


def test_random_walk_matches_with_and_without_broadcast(spark, monkeypatch):
    edges = make_links(spark, [*pairwise("abcd"), "ac"])
    broadcast_result = collect_rows(graph.random_walk(edges, "a", iterations=6))
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 3)
    assert_same_rows(
        collect_rows(graph.random_walk(edges, "a", iterations=6)), broadcast_result
    )


def test_top_pairs_are_exact_when_not_among_most_frequent_items(spark):
    baskets_by_group = {
        "best sellers win": ["ab"] * 3 + ["cd", "ef"],
        "best sellers sell alone": ["a", "b", "c"] * 5 + ["ab", "xy", "xy"],
        "tie with an outsider": ["x", "y", "z"] * 5 + ["xy", "ab"],
        "no pair among best sellers": ["a", "b", "c"] * 2 + ["xy"],
        "no pair at all": ["a", "b", "c", "d"],
    }
    rows = [
        (name, list(items))
        for name, item_lists in baskets_by_group.items()
        for items in item_lists
    ]
    assert collect_rows(
        top_pairs(
            spark.createDataFrame(rows, "name string, items array<string>"),
            ["name"],
            k=1,
        )
    ) == [
        ("best sellers sell alone", 1, "x", "y", 2),
        ("best sellers win", 1, "a", "b", 3),
        ("no pair among best sellers", 1, "x", "y", 1),
        ("tie with an outsider", 1, "a", "b", 1),
    ]


def test_frequent_itemsets_of_any_size_match_brute_force(spark):
    rng = random.Random(2)
    item_lists = [rng.sample("abcdefghij", rng.randrange(8)) for _ in range(60)] + [
        list("stuvwxyz")
    ] * 5
    support = Counter(
        itemset
        for items in item_lists
        for n in range(1, 9)
        for itemset in combinations(sorted(items), n)
    )
    frequent = {itemset: cnt for itemset, cnt in support.items() if cnt >= 5}
    expected = [
        (
            list(itemset),
            cnt,
            not any(
                set(itemset) < set(other) and other_cnt == cnt
                for other, other_cnt in frequent.items()
            ),
        )
        for itemset, cnt in sorted(frequent.items())
    ]
    itemsets_df = patterns.frequent_itemsets(
        make_baskets(spark, *item_lists), min_count=2, min_share=Fraction(1, 13)
    )
    assert collect_rows(patterns.mark_closed(itemsets_df)) == expected
