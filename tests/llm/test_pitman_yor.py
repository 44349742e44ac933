import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import seating
from cdcflow.llm.pitman_yor import PitmanYorConfig, score_documents
from tests.llm.corpus import documents, split_lowercase_words, generate_edge_case_rows

FAST_SAMPLER_OPTIONS = {"burn_in": 1, "samples": 2}


def exact_table_count_distribution(n_customers, weight, discount):
    """Compute the exact distribution of table counts by enumerating all seating arrangements."""
    mass_by_count = Counter()

    def enumerate_seatings(table_sizes, mass):
        if sum(table_sizes) == n_customers:
            mass_by_count[len(table_sizes)] += mass
            return
        enumerate_seatings([*table_sizes, 1], mass * weight)
        for i, size in enumerate(table_sizes):
            enumerate_seatings(
                [*table_sizes[:i], size + 1, *table_sizes[i + 1 :]],
                mass * (size - discount),
            )

    enumerate_seatings([], 1.0)
    return [
        mass_by_count[n_tables] / mass_by_count.total()
        for n_tables in range(n_customers + 1)
    ]


def test_sampled_table_counts_match_exact_distribution():
    samples = seating.sample_table_counts(
        np.full(100_000, 6), np.full(100_000, 1.3), 0.7, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        exact_table_count_distribution(6, 1.3, 0.7), abs=0.006
    )


@pytest.mark.parametrize("weight", [0.01, 3.0, 200.0, 5000.0])
def test_mean_table_count_is_consistent_across_tabulation_limit(weight):
    mean_at_limit, mean_above_limit = (
        seating.sample_table_counts(
            np.full(3000, count), np.full(3000, weight), 0.8, np.random.default_rng(1)
        ).mean()
        for count in (seating.MAX_TABULATED_COUNT, seating.MAX_TABULATED_COUNT + 1)
    )
    assert mean_above_limit == pytest.approx(mean_at_limit, rel=0.05)


@pytest.mark.parametrize("discount", [0.05, 0.6, 0.8, 0.97])
def test_integrated_stirling_numbers_match_recurrence(discount):
    stirling_table = seating.log_stirling(2000, discount)
    for n_customers in (seating.MAX_TABULATED_COUNT + 1, 2000):
        actual = seating.log_scaled_stirling(
            np.full(n_customers, n_customers), np.arange(1, n_customers + 1), discount
        )
        assert actual + math.lgamma(n_customers + 1) == pytest.approx(
            stirling_table[n_customers, 1 : n_customers + 1], abs=1e-6
        )


def test_integrated_stirling_numbers_are_accurate_for_a_billion_customers():
    # Generalized Stirling numbers have a closed form when the discount is 0.5.
    c = 10**9
    table_counts = [1, 2, 50, 30_000, 10**6, 10**8, 10**9 - 3, 10**9]
    lgamma = math.lgamma
    expected = [
        lgamma(2 * c - t)
        - lgamma(t)
        - lgamma(c - t + 1)
        - (c - t) * math.log(4)
        - lgamma(c + 1)
        for t in table_counts
    ]
    assert seating.log_scaled_stirling(
        np.full(len(table_counts), c), np.array(table_counts), 0.5
    ) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("weight", [0.01, 3.0, 60.0, 200.0, 5000.0, 1e6])
def test_samples_for_large_customer_counts_match_exact_cdf(weight):
    log_weights = seating.log_stirling(700, 0.8)[700] + np.arange(701) * math.log(
        weight
    )
    samples = seating.sample_table_counts(
        np.full(4000, 700), np.full(4000, weight), 0.8, np.random.default_rng(2)
    )
    expected_cdf = np.cumsum(np.exp(log_weights - np.logaddexp.reduce(log_weights)))
    assert np.cumsum(np.bincount(samples, minlength=701)) / len(
        samples
    ) == pytest.approx(expected_cdf, abs=0.025)


@pytest.mark.parametrize("weight", [0.0, 0.3, 12.5])
def test_empty_table_mass_matches_tilted_stable_moments(weight):
    masses = seating.sample_empty_table_mass(
        np.full(100_000, weight), 0.6, np.random.default_rng(3)
    )
    assert (masses.mean(), masses.var()) == pytest.approx(
        (weight, 0.4 * weight), rel=0.05
    )


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word has two likely successors."""
    words = [rng.randrange(40)]
    while len(words) < length:
        words.append(
            (words[-1] * 7 + rng.randrange(2)) % 40
            if rng.random() < 0.9
            else rng.randrange(40)
        )
    return " ".join(rng.choice("wW") + str(word) for word in words)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(spark):
    rng = random.Random(8)
    rows = [(n, generate_markov_text(rng, 300)) for n in range(200)] + [
        (500, "never seen before"),
        *generate_edge_case_rows(rng),
    ]
    docs_df = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 10 == 0)
    scored_rows = score_documents(
        docs_df,
        PitmanYorConfig(
            block_bytes=60_000, shard_tokens=20_000, **FAST_SAMPLER_OPTIONS
        ),
    ).collect()

    tokenized_docs = [
        (
            doc_id,
            doc_id is None or doc_id % 10 == 0,
            [*split_lowercase_words(text), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    n_train_tokens = counts.total()
    expected = Counter()
    for doc_id, held_out, tokens in tokenized_docs:
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected[
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            round(base_score, 4),
        ] += 1
    assert (
        Counter((*row[:5], round(row.base_score, 4)) for row in scored_rows) == expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    held_out = [row for row in scored_rows if row.held_out and row.n_tokens == 301]
    assert len(held_out) == 20 and all(
        row.score > 0.5 * row.base_score and row.perplexity < 6 for row in held_out
    )


def test_predictions_sum_to_one_and_are_deterministic(spark):
    rng, words = random.Random(2), ["a", "b", "c"]
    train_rows = [
        (n, " ".join(rng.choices(words, [9, 3, 1], k=rng.randrange(12))))
        for n in range(60)
    ]
    tokens = [*words, "unknown"]
    query_texts = [
        "",
        *tokens,
        *(f"{first} {second}" for first in tokens for second in tokens),
    ]
    docs_df = documents(
        spark, train_rows + [(1000 + n, text) for n, text in enumerate(query_texts)]
    )
    docs_df = docs_df.withColumn("held_out", F.col("doc_id") >= 1000)
    runs = [
        dict(
            score_documents(docs_df, PitmanYorConfig(**FAST_SAMPLER_OPTIONS))
            .select("doc_id", "score")
            .collect()
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1]

    # Texts of up to two words determine the total probability of all texts via a geometric series, which must sum to 1.
    prob_by_text = {text: 10 ** runs[0][1000 + n] for n, text in enumerate(query_texts)}
    one_word_probs = np.array([prob_by_text[token] for token in tokens])
    two_word_probs = np.array(
        [[prob_by_text[f"{first} {second}"] for second in tokens] for first in tokens]
    )
    assert prob_by_text[""] + np.linalg.solve(
        np.eye(4) - (two_word_probs / one_word_probs[:, None]).T, one_word_probs
    ).sum() == pytest.approx(1, abs=0.002)


def test_empty_input_and_empty_training_set(spark):
    config = PitmanYorConfig(burn_in=0, samples=1)
    assert score_documents(
        documents(spark, []).withColumn("held_out", F.lit(False)), config
    ).isEmpty()
    (row,) = score_documents(
        documents(spark, [(1, "a b")]).withColumn("held_out", F.lit(True)), config
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )


def test_trigram_model_beats_bigram_on_second_order_markov_text(spark):
    rng = random.Random(4)

    def generate_second_order_text():
        words = [rng.randrange(7), rng.randrange(7)]
        while len(words) < 100:
            words.append(
                (words[-1] + words[-2]) % 7 if rng.random() < 0.9 else rng.randrange(7)
            )
        return " ".join(map(str, words))

    rows = [
        (n, generate_second_order_text()) for n in range(200)
    ] + generate_edge_case_rows(rng)
    docs_df = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 10 == 0)
    perplexity_by_order = {}
    for order in (2, 3):
        scored_rows = score_documents(
            docs_df,
            PitmanYorConfig(
                order, block_bytes=20_000, shard_tokens=15_000, **FAST_SAMPLER_OPTIONS
            ),
        ).collect()
        assert len(scored_rows) == len(rows) and all(
            -math.inf < row.score < 0 for row in scored_rows
        )
        perplexity_by_order[order] = np.mean(
            [
                row.perplexity
                for row in scored_rows
                if row.held_out and row.n_tokens == 101
            ]
        )
    assert perplexity_by_order[3] < 2 and perplexity_by_order[2] > 6


@pytest.mark.parametrize(
    "setting",
    [{"order": 1}, {"samples": 0}, {"discount": 1.0}, {"parent_strength": 0.0}],
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        PitmanYorConfig(**setting)
