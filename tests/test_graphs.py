"""Tests for graph operators and the campaign graphs built on them, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from cdcflow.operators.graphs import connected_components, overlapping_groups, page_rank
from cdcflow.plans.audiences import campaign_page_rank
from tests.samples import (
    APRIL,
    MARCH,
    MAY,
    row_multiset,
    collect_dicts,
    make_df,
    items,
    progress,
)


def test_overlaps_are_exact_with_high_degree_members(spark):
    rng = random.Random(3)
    groups = [f"g{n:03}" for n in range(300)]
    memberships = {(group, "everywhere") for group in groups} | {
        (group, "busy") for group in groups[:280]
    }
    memberships |= {
        (rng.choice(groups[250:]), f"u{rng.randrange(60)}") for _ in range(400)
    }
    members = defaultdict(set)
    for group, member in memberships:
        members[group].add(member)
    expected = Counter(
        (a, b, len(members[a]), len(members[b]), overlap)
        for a, b in combinations(groups, 2)
        if (overlap := len(members[a] & members[b])) >= 2
    )
    assert (
        row_multiset(
            overlapping_groups(
                make_df(spark, "group string, member string", sorted(memberships))
            )
        )
        == expected
    )


@pytest.mark.parametrize("one_in", [3, 10])
def test_prefix_filtering_finds_all_pairs_meeting_jaccard_threshold(spark, one_in):
    rng = random.Random(4)
    members = {
        f"g{n:02}": {
            f"u{int(400 * rng.random() ** 3)}"
            for _ in range(rng.choice([2, 5, 30, 150, 900]))
        }
        for n in range(90)
    }
    # Boundary case: a pair exactly at the threshold that shares only the larger group's most frequent members.
    members |= {
        "large": {"v0", "v1", *(f"w{n}" for n in range(2 * one_in - 2))},
        "small": {"v0", "v1"},
    }
    expected = Counter(
        (a, b, len(members[a]), len(members[b]), overlap)
        for a, b in combinations(sorted(members), 2)
        if (overlap := len(members[a] & members[b])) >= 2
        and overlap * one_in >= len(members[a] | members[b])
    )
    rows = [
        (group, member)
        for group, group_members in members.items()
        for member in group_members
    ]
    assert ("large", "small", 2 * one_in, 2, 2) in expected and len(expected) > 100
    assert (
        row_multiset(
            overlapping_groups(
                make_df(spark, "group string, member string", rows), one_in
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_ignores_self_loops(spark):
    chain = random.Random(5).sample(range(100, 400), 120)
    edges = [
        *pairwise(chain),
        *[(50, leaf) for leaf in range(1, 20)],
        (2, 1),
        (2, 1),
        (77, 77),
    ]
    expected = {node: min(chain) for node in chain} | {
        node: 1 for node in [50, *range(1, 20)]
    }
    actual = dict(connected_components(make_df(spark, "a int, b int", edges)).collect())
    assert actual == {
        node: component for node, component in expected.items() if node != component
    }


def solve_pagerank(nodes, edges):
    index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[target], index[source]] += weight
    out_weights = transitions.sum(axis=0)
    transitions = np.where(
        out_weights > 0, transitions / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_page_rank_matches_linear_system_solution(spark):
    rng = random.Random(11)
    nodes = list(range(60))
    edges = [
        (rng.randrange(40), rng.choice([0, rng.randrange(50)]), rng.randint(1, 9))
        for _ in range(120)
    ]
    edges += [(50, 51, 1), (51, 52, 1), (52, 50, 1), (3, 50, 1), (53, 53, 2)]
    ranks_df = page_rank(
        make_df(spark, "node int", [(n,) for n in nodes]),
        make_df(spark, "source int, target int, weight int", edges),
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_pagerank(nodes, edges), rel=1e-8
    )


def test_campaign_transitions_are_ordered_by_time_then_campaign(spark):
    enrollments = [
        ("u1", "b", MARCH),
        ("u1", "a", MARCH),
        ("u1", "c", MAY),
        ("u2", "a", APRIL),
        ("u2", "b", MAY),
    ]
    enrollments += [("u2", "undated", ""), ("u3", "alone", MAY)]
    ranks = collect_dicts(
        campaign_page_rank(
            items(
                spark,
                *[
                    progress(user, campaign_id, created_at=time)
                    for user, campaign_id, time in enrollments
                ],
            )
        )
    )
    transition_counts = {
        row["campaign_id"]: (row["moves_in"], row["moves_out"]) for row in ranks
    }
    assert transition_counts == {"a": (0, 2), "b": (2, 1), "c": (1, 0), "alone": (0, 0)}
    expected = solve_pagerank(list(transition_counts), [("a", "b", 2), ("b", "c", 1)])
    assert {row["campaign_id"]: row["score"] for row in ranks} == pytest.approx(
        expected, rel=1e-8
    )
