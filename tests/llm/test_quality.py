import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import class_model, quality, word_model
from cdcflow.llm.queries import jaccard_groups, perplexity_quality, read_table
from cdcflow.llm.word_blocks import TokenizedTexts, store_words, build_word_block
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_prose,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = len(
        {
            start + n
            for start, window in enumerate(windows)
            if counts[window] > 1
            for n in range(5)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def reference_kneser_ney(sequences, max_order, vocab_size=256):
    counts = {max_order: Counter(ngram for sequence in sequences for ngram in sequence)}
    for order in range(max_order - 1, 0, -1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == class_model.BEGIN else 1
    discounts, successors = {}, defaultdict(dict)
    for order, ngram_counts in counts.items():
        count_freq = Counter(ngram_counts.values())
        discounts[order] = (
            0,
            *word_model.estimate_discounts(
                count_freq[1], count_freq[2], count_freq[3], count_freq[4]
            ),
        )
        for ngram, count in ngram_counts.items():
            successors[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / vocab_size
        seen = successors.get(ngram[:-1])
        discount = discounts[len(ngram)]
        if not seen:
            return probability(ngram[1:])
        count = seen.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(other, 3)] for other in seen.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(seen.values())

    return probability


@pytest.mark.parametrize("order", [2, 3])
def test_class_model_matches_reference_kneser_ney(spark, order):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randrange(80)) for _ in range(60)]
    unseen = [generate_prose(rng, 50), "12 SHOUT | (x)", ""]
    _, train_blocks = store_words(
        documents(spark, list(enumerate(texts[2:]))).select("lang", "text"), 2000
    )
    model = class_model.fit_kneser_ney(
        train_blocks, class_model.find_frequent_words(train_blocks), order
    )

    def tokenize(*inputs):
        return TokenizedTexts.of(
            build_word_block(
                pa.record_batch({"text": inputs, "lang": [""] * len(inputs)})
            )
        )

    def ngrams(text):
        symbols = class_model.word_symbols(tokenize(text).codes, model.frequent)
        padded = [
            *[class_model.BEGIN] * (order - 1),
            *symbols.tolist(),
            class_model.END,
        ]
        return [tuple(padded[n : n + order]) for n in range(len(symbols) + 1)]

    probability = reference_kneser_ney(list(map(ngrams, texts[2:])), order)
    expected = [
        10 ** -np.mean([math.log10(probability(ngram)) for ngram in ngrams(text)])
        for text in texts[:3] + unseen
    ]
    assert model.perplexities(tokenize(*texts[:3], *unseen)) == pytest.approx(expected)
    for context in (
        0,
        1 << 8 | 2,
        250 << 8 | 251,
        class_model.BEGIN << 8 | class_model.BEGIN,
    ):
        assert (
            10
            ** model.log_probabilities(np.arange(256, dtype=np.uint32) | context << 8)
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_saved_word_model_matches_reference_kneser_ney_across_blocks_buckets_and_passes(
    spark, root, order
):
    rng = random.Random(2)
    rows = [(n, generate_prose(rng, n % 40 * 2), "en") for n in range(120)]
    model = word_model.fit_word_model(
        documents(spark, rows[:70]), order, block_bytes=2000, bucket_words=220 // order
    )
    model.save(f"{root}/model")
    model.discard()
    scored = word_model.WordModel.load(spark, f"{root}/model").score(
        documents(spark, [*rows, (-1, "a", "new")]), 2000
    )
    actual = dict(scored.collect())

    def ngrams(text):
        padded = [
            *[class_model.BEGIN] * (order - 1),
            *split_words(text),
            class_model.END,
        ]
        return [tuple(padded[n : n + order]) for n in range(len(padded) - order + 1)]

    probability = reference_kneser_ney(
        [ngrams(text) for _, text, _ in rows[:70]],
        order,
        word_model.OOV_VOCABULARY_SIZE,
    )
    for n, text, _ in rows:
        assert actual[n] == pytest.approx(
            10 ** -np.mean([math.log10(probability(ngram)) for ngram in ngrams(text)])
        )
    assert actual.pop(-1) == pytest.approx(word_model.OOV_VOCABULARY_SIZE)

    train_blocks, scored = (
        store_words(documents(spark, subset).select("lang", "text"), 2000)[1]
        for subset in (rows[:70], rows)
    )
    held_out_scores = word_model.held_out_perplexities(
        train_blocks, scored, order, 220 // order
    ).collect()
    assert sorted(row.word_perplexity for row in held_out_scores) == pytest.approx(
        sorted(actual.values())
    )


def test_partial_pass_emits_messages_only_for_selected_buckets():
    rng = random.Random(7)
    texts = [generate_prose(rng, n) for n in range(60)]
    words = TokenizedTexts.of(
        build_word_block(pa.record_batch({"text": texts, "lang": ["en", "es"] * 30}))
    )
    trigram_counts = np.ones(
        len(word_model._PaddedTexts(words).hashes(3)), [("count", "f4")]
    )
    count_dtype = np.dtype(
        [("key", "u8"), ("count", "f4"), ("total", "f4"), ("left", "f4")]
    )

    def build_messages(bucket_filter):
        sent = word_model._propagate_counts(
            0,
            words,
            (trigram_counts, None),
            2,
            5,
            count_dtype,
            np.array([0, 0.5, 1, 1.5]),
            bucket_filter,
        )
        return pa.table(sent).to_pylist()

    for part in range(2):
        assert (
            build_messages(
                partial(word_model._is_in_part, buckets=5, part=part, parts=2)
            )
            == build_messages(None)[part::2]
        )


def test_sorts_hashes_that_differ_only_in_low_bits():
    sorted_hashes, order, is_new = word_model._sort_hashes(
        np.array([3, 2, 3, 2**63, 1], np.uint64)
    )
    assert (sorted_hashes[is_new].tolist(), order.tolist()) == (
        [1, 2, 3, 2**63],
        [4, 1, 0, 2, 3],
    )


def test_rejects_noise_foreign_words_and_boilerplate_with_typical_word_shapes(spark):
    rng = random.Random(6)
    vocabulary = split_words(generate_prose(rng, 600))
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(162)]

    # Deliberately corrupt the text by replacing the inner letters of long words, which preserves word shapes.
    def corrupt_words(text, next_letter):
        return " ".join(
            w[:2] + next_letter() * (len(w.encode()) - 3) + w[-1] if is_long(w) else w
            for w in text.split()
        )

    def is_long(word):
        return len(word) > 4 and (word[:2] + word[-1]).isascii()

    rows = [(n, text, "en") for n, text in enumerate(texts[:80])]
    rows += [
        (100 + n, corrupt_words(text, lambda: "x"), "other")
        for n, text in enumerate(texts[80:160])
    ]
    rows += [(200, corrupt_words(texts[160], lambda: rng.choice("cgjwy")), "en")]
    rows += [(201, corrupt_words(texts[161], lambda: "x"), "en")]
    boilerplate = " ".join(rng.choices(vocabulary, k=50))
    rows += [
        (300 + n, f"{text} {boilerplate}", "stock") for n, text in enumerate(texts[:40])
    ] + [(202, boilerplate, "stock")]
    rejected_df = quality.evaluate_quality(documents(spark, rows)).where("NOT kept")
    assert collect_multiset(
        rejected_df, "doc_id", F.expr("word_perplexity < min_word_perplexity")
    ) == Counter([(200, False), (201, False), (202, True)])


def test_perplexity_bounds_are_inclusive(spark):
    columns = [
        prefix + name
        for name in ("perplexity", "word_perplexity")
        for prefix in ("min_", "", "max_")
    ]
    rows = [
        (2, 2, 3, 2, 3, 3),
        (2, 3, 3, 2, 2, 3),
        (2, 1, 3, 2, 2, 3),
        (2, 2, 3, 2, 4, 3),
    ]
    actual = (
        spark.createDataFrame(rows, columns).select(quality.is_in_bands()).collect()
    )
    assert [in_bounds for (in_bounds,) in actual] == [True, True, False, False]


def test_estimates_discounts_from_counts_of_counts():
    assert word_model.estimate_discounts(100, 50, 30, 20) == pytest.approx(
        (0.5, 1.1, 5 / 3)
    )
    assert word_model.estimate_discounts(5, 0, 1, 1) == word_model.FALLBACK_DISCOUNTS


def test_applies_base_rules_and_both_perplexity_bands(spark):
    rng = random.Random(4)
    rows = [(n, generate_prose(rng, 200), "en") for n in range(150)]
    # Deliberately corrupted input: a table (too predictable in one language, normal in another) and random casing.
    tables = [
        " | ".join(f"cell{rng.randrange(10**6)}" for _ in range(100)) for _ in range(12)
    ]
    noise = " ".join(
        rng.choice([str.lower, str.capitalize])(word)
        for word in split_words(generate_prose(rng, 400))
    )
    rows += [
        (200, tables[0], "en"),
        (201, noise, "en"),
        *((210 + n, t, "tables") for n, t in enumerate(tables[1:])),
    ]
    rows += [
        (400 + n, apply_random_edits(rng, rows[0][1], n % 3), "en") for n in range(30)
    ]
    at_threshold = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    rows += [
        (300, at_threshold, "x"),
        (301, at_threshold.rsplit(" ", 1)[0], "x"),
        (302, "same\n \n \nsame\nsame <b>", "y"),
        *generate_edge_case_rows(rng),
    ]
    docs = documents(spark, rows)
    quality_df = quality.evaluate_quality(docs).cache()
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_multiset(quality_df, "doc_id", *metric_cols) == Counter(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    by_id = {row.doc_id: row for row in quality_df.collect()}
    assert all(
        by_id[n].kept for n in [*range(150), *range(210, 221), 300, *range(400, 430, 3)]
    )
    assert (
        sum(by_id[n].kept for n in range(400, 430)) >= 26
    ), "most near copies share their original's half"
    assert (
        by_id[200].perplexity < by_id[200].min_perplexity
        and by_id[201].perplexity > by_id[201].max_perplexity
    )
    assert [by_id[n].kept for n in (200, 201, 301, 302, 900)] == [False] * 5
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and collect_multiset(
        filtered_df, "doc_id"
    ) == collect_multiset(quality_df.where("kept"), "doc_id")


def test_large_near_duplicate_group_counts_as_one_document(spark):
    rng = random.Random(5)
    rows = [(n, generate_prose(rng, 200), "en" if n < 60 else "es") for n in range(600)]
    # Deliberately corrupted input: a table, plus near-duplicates of one text that make up a third of all rows.
    rows += [(600, " | ".join(f"cell{rng.randrange(10**6)}" for _ in range(100)), "en")]
    original = generate_prose(rng, 80)
    duplicates = [
        (1000 + n, apply_random_edits(rng, original, 2), "en") for n in range(300)
    ]
    baseline, actual = (
        {
            row.doc_id: row
            for row in quality.evaluate_quality(
                documents(spark, rows + extra_rows)
            ).collect()
        }
        for extra_rows in (duplicates[:1], duplicates)
    )
    assert [n for n, row in actual.items() if not row.kept] == [600] and len(
        actual
    ) == 901
    for name in ("perplexity", "min_perplexity", "max_perplexity"):
        assert [actual[n][name] for n in range(600)] == pytest.approx(
            [baseline[n][name] for n in range(600)], rel=0.05
        )


def test_quality_matches_held_out_labels_and_duplicate_flags_match_exact_join(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    quality_df = perplexity_quality(spark, data_dir).where("NOT base_failed")
    labelled_df = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2

    groups = quality_df.join(jaccard_groups(spark, data_dir), "doc_id").groupBy(
        "component_id", "lang"
    )
    counts = groups.agg(F.count("*") - 1, F.count_if("is_copy")).collect()
    n_duplicates = sum(row[2] for row in counts)
    n_detected = sum(min(row[2:]) for row in counts)
    assert n_duplicates > 20 and n_detected >= 0.99 * n_duplicates


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()
