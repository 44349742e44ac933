import random
import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from cdcflow.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    rank_collocations,
)
from cdcflow.llm.collocations_sql import PHRASE_COLLOCATIONS
from cdcflow.llm.phrase_counts import count_phrases
from cdcflow.llm.queries import phrase_collocations
from tests.llm.corpus import collect_multiset, documents, generate_edge_case_rows


def count_ngrams(rows, max_words):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words, counts = (
                re.findall("[^ \t]+", clause),
                counts_by_lang["und" if lang is None else lang],
            )
            counts[()] += len(words)
            counts.update(
                tuple(words[i : i + k])
                for k in range(1, max_words + 1)
                for i in range(len(words) - k + 1)
            )
    return counts_by_lang


def brute_force_collocations(counts_by_lang, config):
    ranked = []
    for lang, counts in counts_by_lang.items():
        candidates, scored = {
            ngram: freq
            for ngram, freq in counts.items()
            if len(ngram) > 1 and freq >= config.min_count
        }, []
        subsumed = {
            ngram[start:end]
            for ngram, freq in candidates.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if 100 * freq >= config.absorbed_percent * counts[ngram[start:end]]
        }
        for ngram in candidates.keys() - subsumed:
            freq, split_counts = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, _, left_count, right_count = min(
                (2_000_000 * freq // sum(pair), k, *pair)
                for k, pair in enumerate(split_counts)
            )
            scored.append(
                (" ".join(ngram), freq, left_count, right_count, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return Counter(ranked)


def test_counts_and_ranks_match_brute_force(spark):
    rng = random.Random(3)
    config = CollocationConfig(min_count=4, top=150)
    words = [
        "the",
        "The",
        "the",
        "a",
        "a\0",
        "a\x01b",
        "ab",
        "É",
        "é",
        "🙂",
        "￮",
        "x y",
        "b.",
        "c\t",
        "d\x0b",
    ]
    rows = [
        (n, " ".join(rng.choices(words, k=200)), rng.choice(["en", "und", None, ""]))
        for n in range(60)
    ]
    rows += [
        (
            100,
            "new york city. " * 8
            + "new york! " * 2
            + "old town hall; " * 7
            + "old town, " * 2,
            "ties",
        )
    ]
    rows += [
        (101, "la " * 7, "ties"),
        (102, "too rare", "few"),
        *((*row, "en") for row in generate_edge_case_rows(rng)),
    ]
    expected_counts = count_ngrams(rows, config.max_words)

    counts_df = count_phrases(
        documents(spark, rows), config.max_words, config.min_count, 15, 20_000
    )
    frequent_ngrams = [
        (lang, " ".join(ngram), len(ngram), n)
        for lang, counts in expected_counts.items()
        for ngram, n in counts.items()
        if n >= 4
    ]
    assert collect_multiset(counts_df, "lang", "phrase", "length", "count") == Counter(
        frequent_ngrams
    )
    actual = collect_multiset(rank_collocations(counts_df, config), "*")
    assert actual == brute_force_collocations(expected_counts, config)
    boundary_phrases = {row[2] for row in actual if row[0] == "ties"}
    assert boundary_phrases == {
        "new york city",
        "old town hall",
        "old town",
        "la la la la",
    }


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    config = CollocationConfig(max_words=3, min_count=1)
    scale_factor = 2**59 + 1
    rows = [(1, "a b c. a b. b c d. a. a b", "en")]
    counts_df = count_phrases(documents(spark, rows), 3, 1).withColumn(
        "count", F.col("count") * scale_factor
    )
    scaled_counts = {
        "en": Counter(
            {
                ngram: n * scale_factor
                for ngram, n in count_ngrams(rows, 3)["en"].items()
            }
        )
    }
    assert collect_multiset(
        rank_collocations(counts_df, config), "*"
    ) == brute_force_collocations(scaled_counts, config)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = Counter(conn.sql(PHRASE_COLLOCATIONS).fetchall())
    assert (
        expected
        and collect_multiset(phrase_collocations(spark, str(data_dir)), "*") == expected
    )


def test_empty_input(spark):
    assert mine_collocations(documents(spark, [])).isEmpty()
