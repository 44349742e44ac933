import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest

from cdcflow.llm import blocks
from cdcflow.llm.repeats import (
    RepeatSearchConfig,
    build_lcp_intervals,
    remove_repeats,
    find_repeat_groups,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_prose,
)


def make_corpus():
    rng = random.Random(7)
    base = generate_prose(rng, 120)
    passage = generate_prose(rng, 20)
    texts = [apply_random_edits(rng, base, n % 6) for n in range(25)] + [
        f"{generate_prose(rng, 9)} {passage} {generate_prose(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        "".join(rng.choices(["a" * 9, "ab" * 7, "\0" * 11, "b"], k=rng.randrange(30)))
        for _ in range(40)
    ]
    texts += [
        base.encode()[start:][:size].decode(errors="ignore")
        for start in (0, 77)
        for size in (49, 50, 51)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *generate_edge_case_rows(rng),
        (950, "z" * 60),
        (None, base),
    ]


def brute_force_repeats(rows, width):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = defaultdict(lambda: math.inf)
    for sort_key, data in texts:
        for start in range(len(data) - width + 1):
            first_seen[data[start : start + width]] = min(
                first_seen[data[start : start + width]], sort_key
            )
    expected = Counter()
    for (doc_id, _), (sort_key, data) in zip(rows, texts, strict=True):
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen[data[start : start + width]] < sort_key:
                mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        expected[
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        ] += 1
    return expected


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(block_bytes=3000, bucket_bytes=20_000, hot_anchor=20),
        RepeatSearchConfig(min_bytes=13),
    ],
)
def test_remove_repeats_matches_brute_force(spark, search):
    rows = make_corpus()
    actual = remove_repeats(documents(spark, rows), search).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in actual
    ) == brute_force_repeats(rows, search.min_bytes)


def test_builds_all_lcp_intervals_for_banana():
    # Sorted suffixes: a, ana, anana, banana, na, nana.
    assert build_lcp_intervals(np.array([0, 1, 3, 0, 0, 2, 0])).tolist() == [
        [3, 1, 3],
        [1, 0, 3],
        [2, 4, 6],
    ]


def occurrences(tree):
    """Yield ``(group, doc_id, start)`` for each occurrence, once for its group and once for each ancestor."""
    by_id = {row.group_id: row for row in tree}
    assert len({row[:4] for row in tree}) == len(by_id)
    for row in tree:
        group = None if row.start is None else row
        while group is not None:
            yield by_id[group.group_id], row.doc_id, row.start
            assert (
                group.parent_id is None or by_id[group.parent_id].length < group.length
            )
            group = by_id.get(group.parent_id)


def collect_repeat_groups(spark, texts, search):
    """Return the positions of each repeat group, keyed by ``(group_id, n_occurrences, passage)``."""
    groups = defaultdict(set)
    tree = find_repeat_groups(
        documents(spark, [(n, text.decode()) for n, text in texts.items()]), search
    ).collect()
    positions = [(row.doc_id, row.start) for row in tree if row.start is not None]
    assert len(set(positions)) == len(positions) > len(tree) / 2
    for group, doc_id, start in occurrences(tree):
        passage = texts[doc_id][start:][: group.length]
        assert (doc_id, start) not in groups[
            group.group_id, group.n_occurrences, passage
        ]
        groups[group.group_id, group.n_occurrences, passage].add((doc_id, start))
    return groups


def extend_repeat(texts, positions, length):
    """Extend a repeat bytewise in both directions while all occurrences match, and return its positions and length."""

    def all_match_at(offset):
        values = {
            texts[n][start + offset] if 0 <= start + offset < len(texts[n]) else None
            for n, start in positions
        }
        return len(values) == 1 and None not in values

    left = 0
    while all_match_at(-left - 1):
        left += 1
    while all_match_at(length):
        length += 1
    return frozenset((n, start - left) for n, start in positions), left + length


def test_groups_list_all_occurrences_and_cover_every_repeated_window(spark):
    rng = random.Random(9)
    passage = generate_prose(rng, 70)
    injected = {1000 + n: f"{'#' * n}{n}{passage}{n}" for n in range(4)} | {
        1004: f"<{passage}>[{passage}]"
    }
    texts = {n: text.encode() for n, text in [*make_corpus()[:60], *injected.items()]}
    groups = collect_repeat_groups(
        spark, texts, RepeatSearchConfig(block_bytes=5000, bucket_bytes=9000)
    )

    window_index = defaultdict(list)
    for n, text in texts.items():
        for start in range(len(text) - 49):
            window_index[text[start : start + 50]].append((n, start))
    for (_, count, text), positions in groups.items():
        assert positions == {
            (n, start)
            for n, start in window_index[text[:50]]
            if texts[n].startswith(text, start)
        }
        assert count == len(positions) > 1
    reported = {
        (frozenset(positions), len(text)) for (_, _, text), positions in groups.items()
    }
    assert len(reported) == len(groups)
    assert all(extend_repeat(texts, *group) == group for group in reported)
    assert {
        extend_repeat(texts, matches, 50)
        for matches in window_index.values()
        if len(matches) > 1
    } <= reported
    assert [
        (count, text)
        for (_, count, text), matches in groups.items()
        if min(matches)[0] >= 1000
    ] == [(6, passage.encode())]


def test_repeat_is_not_split_when_its_substrings_occur_elsewhere(spark):
    rng = random.Random(3)
    prefix, middle, suffix = (generate_prose(rng, count) for count in (40, 700, 60))
    full_text = f"{prefix}+{generate_prose(rng, 30)}+{middle}+{generate_prose(rng, 30)}+{suffix}"
    texts = [full_text, f"({full_text})", f"[{prefix}]", f"<{middle}>", f"={suffix}="]
    groups = collect_repeat_groups(
        spark,
        dict(enumerate(map(str.encode, texts))),
        RepeatSearchConfig(block_bytes=3000),
    )
    actual = sorted(
        (text.decode(), sorted(n for n, _ in positions))
        for (_, _, text), positions in groups.items()
    )
    assert actual == sorted(
        [
            (full_text, [0, 1]),
            (prefix, [0, 1, 2]),
            (middle, [0, 1, 3]),
            (suffix, [0, 1, 4]),
        ]
    )


def find_maximal_repeats(texts, width):
    """Find all maximal repeats by taking the longest match at each pair of positions whose preceding bytes differ."""
    window_index = defaultdict(list)
    for n, text in texts.items():
        for start in range(len(text) - width + 1):
            window_index[text[start : start + width]].append((n, start))
    passages = {
        commonprefix([texts[a][i:], texts[b][j:]])
        for positions in window_index.values()
        for (a, i), (b, j) in combinations(positions, 2)
        if i == 0 or j == 0 or texts[a][i - 1] != texts[b][j - 1]
    }
    return {
        text: {
            (n, offset)
            for n, offset in window_index[text[:width]]
            if texts[n].startswith(text, offset)
        }
        for text in passages
    }


def test_finds_all_maximal_repeats_including_those_composed_of_more_frequent_windows(
    spark,
):
    rng = random.Random(5)
    x, y, z = (generate_prose(rng, count) for count in (30, 150, 30))
    injected = {
        1000: x + y + z,
        1001: x + y + z,
        1002: x + y,
        1003: y + z,
        1004: "ab" * 150,
    }
    texts = {n: text.encode() for n, text in [*make_corpus()[:60], *injected.items()]}
    groups = collect_repeat_groups(
        spark,
        texts,
        RepeatSearchConfig(block_bytes=5000, bucket_bytes=9000, hot_anchor=20),
    )
    actual = {text: positions for (_, _, text), positions in groups.items()}
    assert actual.get(texts[1000]) == {(1000, 0), (1001, 0)}
    assert actual == find_maximal_repeats(texts, 50)
    assert len({group_id for group_id, _, _ in groups}) == len(groups) == len(actual)


def test_repeat_tree_stays_compact_for_near_duplicates(spark):
    rng = random.Random(6)
    base = generate_prose(rng, 300)
    rows = [(n, apply_random_edits(rng, base, 2)) for n in range(200)]
    tree = find_repeat_groups(documents(spark, rows)).toPandas()
    assert len(tree) < sum(len(text.split()) for _, text in rows)
    assert tree.drop_duplicates("group_id").n_occurrences.sum() > 20 * len(tree)


def test_lookups_for_scattered_near_duplicates_are_concentrated_in_few_blocks(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_visit = blocks.visit_with_rows
    calls = []
    base = generate_prose(rng, 200)
    rows = [
        (n, generate_prose(rng, 200) if n % 20 else apply_random_edits(rng, base, 1))
        for n in range(600)
    ]

    def visit_spy(stored_blocks, lookups, *args):
        calls.append(Counter(row.block for row in lookups.collect()))
        return original_visit(stored_blocks, lookups, *args)

    monkeypatch.setattr(blocks, "visit_with_rows", visit_spy)
    find_repeat_groups(documents(spark, rows), RepeatSearchConfig(block_bytes=60_000))
    lookups = calls[0]
    assert sum(count for _, count in lookups.most_common(3)) > 0.7 * lookups.total() > 0


def test_repeat_groups_handle_edge_case_rows(spark):
    rng = random.Random(8)
    duplicate_text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, duplicate_text),
        (2, None),
        (3, ""),
        (4, "\0" * 400),
        (5, long_text),
        (6, long_text),
    ]
    actual = defaultdict(Counter)
    for group, doc_id, start in occurrences(
        find_repeat_groups(documents(spark, rows)).collect()
    ):
        actual[group.group_id, group.length][doc_id, start] += 1
    expected = [
        (size, {(4, start): 1 for start in range(401 - size)})
        for size in range(50, 400)
    ]
    expected += [
        (len(duplicate_text.encode()), {(1, 0): 2, (None, 0): 1}),
        (len(long_text.encode()), {(5, 0): 1, (6, 0): 1}),
    ]
    assert Counter(
        (size, frozenset(counts.items())) for (_, size), counts in actual.items()
    ) == Counter((size, frozenset(counts.items())) for size, counts in expected)


def test_handles_empty_input_and_input_without_repeats(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert [
        row.kept for row in remove_repeats(documents(spark, [(1, None)])).collect()
    ] == [b""]
    assert find_repeat_groups(documents(spark, [(1, None), (None, "short")])).isEmpty()
