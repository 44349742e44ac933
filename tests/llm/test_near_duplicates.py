import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from cdcflow.llm import arrays, near_duplicates
from cdcflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cdcflow.llm.signatures import Probes, build_postings
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_edge_case_rows,
    generate_prose,
)

SMALL_TASKS = SimilarityConfig(
    block_bytes=30_000, bucket_bytes=90_000, block_tokens=4000
)


def shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def make_corpus():
    rng, texts = random.Random(9), []
    for size in (8, 15, 30, 60, 120, 400):
        base_text = generate_prose(rng, size)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(1 + size // 25 + 1))
            for _ in range(14)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    numbered_words = [f"n{n}" for n in range(14)]
    texts += [" ".join(numbered_words[:size]) for size in (8, 9, 14)] + [
        generate_prose(rng, 50) for _ in range(20)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows(rng), (None, texts[0].upper())]


def brute_force_groups(rows):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingle_set), min(doc_ids, default=None))
        for row, shingle_set, doc_ids in zip(rows, shingle_sets, member_ids)
    ]


def test_probes_find_all_similar_pairs_with_arbitrary_costs():
    rng = np.random.default_rng(0)
    universe = arrays.mix64(np.arange(1, 81, dtype=np.uint64))
    token_sets = [
        universe[:size][rng.random(size) < 0.92] for size in rng.integers(1, 80, 400)
    ]
    token_sets = [tokens for tokens in token_sets if len(tokens)]
    unique_counts = np.array(
        [rng.integers(len(tokens) // 12 + 1) for tokens in token_sets]
    )
    block = {
        "tokens": np.concatenate(token_sets),
        "offsets": arrays.sizes_to_offsets(list(map(len, token_sets))),
        "unique": unique_counts,
    }
    probes, (posting_keys, posting_owners) = Probes.of(block, 80), build_postings(
        block, 80
    )
    allowances = probes.allocate(rng.integers(0, 9, len(probes.keys)) ** 3)
    probe_owners = probes.owners

    def get_probe_keys(query, candidate):
        return set(
            probes.keys[
                (probe_owners == query) & (allowances >= unique_counts[candidate])
            ].tolist()
        )

    indexed_keys = [
        set(posting_keys[posting_owners == n].tolist()) for n in range(len(token_sets))
    ]
    full_sets = [
        {*tokens.tolist(), *((n, i) for i in range(unique_counts[n]))}
        for n, tokens in enumerate(token_sets)
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if is_near_duplicate(full_sets[a], full_sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        get_probe_keys(a, b) & indexed_keys[b]
        and get_probe_keys(b, a) & indexed_keys[a]
        for a, b in similar_pairs
    )


def test_longest_posting_lists_are_probed_only_for_candidates_with_few_unique_tokens():
    block = {
        "tokens": arrays.mix64(np.arange(1, 101, dtype=np.uint64)),
        "offsets": np.array([0, 100]),
    }
    probes = Probes.of(block | {"unique": np.array([5])}, 80)
    costs = probes.option + 1
    allowances = probes.allocate(costs)
    assert allowances.max() == 100 // 4 - 5
    total_costs = [costs[allowances >= n_unique].sum() for n_unique in range(22)]
    assert (
        all(cost > next_cost for cost, next_cost in pairwise(total_costs))
        and total_costs[-1] == 0
    )


@pytest.mark.parametrize("similarity", [SMALL_TASKS, SimilarityConfig(pivot_passes=0)])
def test_groups_match_brute_force(spark, similarity):
    rows = make_corpus()
    groups_df = find_near_duplicate_groups(documents(spark, rows), similarity)
    assert collect_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(brute_force_groups(rows))


def test_large_cluster_at_threshold_is_connected_through_central_pivot(
    spark, monkeypatch
):
    rng = random.Random(4)

    def generate_variant(n_edits):
        edit_positions = rng.sample(range(5, 145), n_edits)
        return " ".join(
            f"e{rng.random()}" if pos in edit_positions else f"w{pos}"
            for pos in range(150)
        )

    # Synthetic data: few two-edit variants match each other, but all match the one-edit variant. The two duplicate
    # outliers have no unique shingles, so they rank highest despite being dissimilar to the rest.
    outlier = generate_variant(6)
    rows = list(
        enumerate(
            [
                outlier,
                outlier.upper(),
                generate_variant(1),
                *[generate_variant(2) for _ in range(500)],
            ]
        )
    )
    original_all_links = near_duplicates._all_links
    probe_doc_counts = []

    def spy_all_links(lookups, *args):
        probe_doc_counts.append(lookups.select("a").distinct().count())
        return original_all_links(lookups, *args)

    monkeypatch.setattr(near_duplicates, "_all_links", spy_all_links)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(pivot_passes=1)
    )
    assert collect_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(brute_force_groups(rows))
    assert probe_doc_counts[0] < 10


def test_pairs_match_brute_force(spark):
    rows = [row for row in make_corpus() if row[0] is not None and 0 <= row[0] < 900]
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    shingle_sets = sorted(
        (doc_id, shingles(text)) for text, doc_id in first_id_by_text.items()
    )
    expected = Counter(
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if is_near_duplicate(set_a, set_b)
    )
    assert (
        collect_multiset(
            find_similar_pairs(documents(spark, rows), SMALL_TASKS), "a", "b"
        )
        == expected
    )


def test_finds_pairs_in_edge_case_rows(spark):
    rng = random.Random(2)
    rows = generate_edge_case_rows(rng)
    text = generate_prose(rng, 100)
    rows += [
        (1, text),
        (1, f"{text} more"),
        (None, text.upper().replace("É", "é").replace("Ö", "ö")),
    ]
    assert collect_multiset(find_similar_pairs(documents(spark, rows)), "a", "b") == {
        (903, 904): 1,
        (1, 1): 1,
        (1, None): 2,
    }


def test_keeps_one_document_per_group(spark):
    rng = random.Random(1)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, other_text),
        (8, ""),
        (9, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text + " more"), (None, other_text), (8, ""), (9, None), (4, "")]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
