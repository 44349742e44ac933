"""Tests for spelling variant detection. All words and misspellings are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cdcflow.llm import spelling
from cdcflow.llm.fm_index import WordIndex, build_suffix_array
from cdcflow.llm.spelling import SpellingConfig, group_variants, spelling_variants
from tests.llm.corpus import documents, generate_edge_case_rows


def extract_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def generate_edits(word, alphabet):
    splits = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    return {
        head + char + rest
        for head, tail in splits
        for char in ["", *alphabet]
        for rest in (tail, tail[1:])
    } - {word}


def brute_force_corrections(counts, min_length=7):
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    alphabet = set("".join(counts))
    corrections = {}
    n_neighbors = {}
    for word, n in counts.items():
        neighbors = sorted(
            generate_edits(word, alphabet) & counts.keys(),
            key=lambda other: (-counts[other], other),
        )
        corrections[word], n_neighbors[word] = (
            neighbors[0] if neighbors and counts[neighbors[0]] >= 10 * n else None
        ), len(neighbors)

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return Counter(
        (w, corrections[w], find_root(w), n, n_neighbors[w], counts.get(corrections[w]))
        for w, n in counts.items()
    )


@given(st.lists(st.integers(1, 2), min_size=1, max_size=200))
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, *symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab🙂", min_size=1, max_size=5), unique=True, max_size=60),
    st.booleans(),
)
def test_search_scheme_finds_exactly_the_edits_in_its_inexact_half(words, exact_left):
    actual = WordIndex(pa.array(words, pa.string())).near(
        np.arange(len(words)), exact_left
    )
    expected = {
        (word, word[:n] + replacement + word[n + 1 :])
        for word in words
        for n in range(len(word))
        for replacement in ["", *"ab🙂"]
        if (n >= len(word) // 2) == exact_left and replacement != word[n]
    }
    assert sorted((words[a], words[b]) for a, b in zip(*actual)) == sorted(
        p for p in expected if p[1] in words
    )


def test_resolves_corrections_and_roots_with_ties_and_edge_case_rows(spark):
    long_word = "ab" * 150
    counts = {
        "receive": 200,
        "receives": 20,
        "recieves": 2,
        "Receivss": 2,
        "receivex": 20,
        "receivxs": 3,
    }
    counts |= {
        "abcdefÀ": 30,
        "abcdefz": 30,
        "ABCDEFà": 3,
        "shorty": 50,
        "shortyy": 2,
        "single" * 2: 1,
    }
    counts |= {
        "aaaaaaaa": 20,
        "aaaaaaa": 2,
        long_word: 20,
        long_word[:200] + long_word[201:]: 2,
    }
    rows = [
        (n, f"{word}-9 " * count) for n, (word, count) in enumerate(counts.items())
    ] + generate_edge_case_rows(random.Random(1))
    actual = spelling_variants(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_corrections(
        Counter(token for _, text in rows for token in extract_words(text))
    )
    by_word = {row.word: row[1:3] for row in actual}
    assert by_word["receivss"] == ("receives", "receive") and by_word["abcdefà"] == (
        "abcdefz",
        "abcdefz",
    )
    assert by_word["receivxs"] == (None, "receivxs") and by_word["shortyy"] == (
        None,
        "shortyy",
    )


def test_splits_skewed_prefix_group_without_losing_matches(spark):
    rng = random.Random(2)
    config = SpellingConfig(min_length=1, shard_letters=3000, group_words=40)
    words = {
        "samehalf" + "".join(rng.choices("abc", k=rng.randint(6, 8)))
        for _ in range(900)
    } | {"a", "b", "ab"}
    counts = {word: rng.choice([2, 2, 20]) for word in sorted(words)}
    rows = [(word,) for word in [*Counter(counts).elements(), None, None, "", ""]]
    actual = group_variants(
        spark.createDataFrame(rows, "word string"), config
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_corrections(counts, 1)
    routes_df, _ = spelling._build_routes(
        spark.createDataFrame(list(counts.items()), "word string, n long"),
        config.group_words,
    )
    assert (
        max(size for _, size in routes_df.groupBy("group").count().collect())
        <= config.group_words
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert spelling_variants(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        SpellingConfig(ratio=1)
