"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

from cdcflow.llm import decontamination
from cdcflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    unmatchable_items,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_prose,
)

QUESTION_TEMPLATE = "{0} walks {1} {4} to the market and buys {2} ripe pears there. {3} then carries all {5} pears back home."
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 3, 12, "Tom", "km", 12)
BENCHMARK_SCHEMA = "item_id long, text string"


def test_flags_only_copies_and_consistent_variants(spark):
    rng = random.Random(6)
    passage = generate_prose(rng, 40)
    items = [
        (1, BENCHMARK_ITEM),
        (2, passage),
        (2, passage),
        (3, "name the largest blue planet"),
        (4, "too short"),
        (5, None),
    ]
    items += [
        (None, "an item that nobody has given a number to"),
        (6, " ".join(map(str, range(20)))),
    ]
    cases = {
        0: (BENCHMARK_ITEM, [1], False),
        1: (f"“{BENCHMARK_ITEM.upper()}”".replace(" ", " \n"), [1], False),
        2: (
            QUESTION_TEMPLATE.format(
                "Émile", "7.5", "forty", "Émile", "miles", "forty"
            ),
            [1],
            True,
        ),
        3: (QUESTION_TEMPLATE.format("Ann", 5, 8, "Bea", "km", 9), None, False),
        4: (" ".join(passage.split()[10:23]), [2], False),
        5: (" ".join(passage.split()[10:22]), None, False),
        6: (f"Name the largest blue planet! {passage}", [2, 3], False),
        7: ("too short", None, False),
        8: ("an item that nobody has given a number to", [], False),
        9: (" ".join(map(str, range(50, 70))), None, False),
    }
    rows = [
        (n, f"{generate_prose(rng, 20)} before {text} after {generate_prose(rng, 20)}")
        for n, (text, _, _) in cases.items()
    ]
    rows += [
        *generate_edge_case_rows(rng),
        (None, BENCHMARK_ITEM),
        (921, BENCHMARK_ITEM),
        (930, BENCHMARK_ITEM),
        (930, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    results = find_contamination(docs_df, benchmark_df).collect()
    assert len(results) == len(rows)
    results_by_id = {
        row.doc_id: (row.contaminated, row.item_ids, row.reparameterised)
        for row in results
    }
    assert {n: results_by_id[n] for n in cases} == {
        n: (item_ids is not None, item_ids or [], reparameterised)
        for n, (_, item_ids, reparameterised) in cases.items()
    }
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    contaminated_ids = {
        n for n, (_, item_ids, _) in cases.items() if item_ids is not None
    }
    expected = [
        row
        for row in rows
        if row[0] not in contaminated_ids and row[1] != BENCHMARK_ITEM
    ]
    assert collect_multiset(cleaned_df, "doc_id", "text") == collect_multiset(
        documents(spark, expected), "doc_id", "text"
    )


def tokenize_with_word_indices(text, as_template):
    """Tokenize ASCII text into (token, source words, word indices) tuples."""
    tokens, prev_end = [], 0
    for word_index, match in enumerate(
        re.finditer(r"[A-Za-z]*\d+(?:[.,]\d+)*|[A-Za-z]+", text)
    ):
        word = token = match.group().lower()
        if as_template and (
            word[0].isdigit() or word in decontamination.NUMBER_WORDS.split()
        ):
            token = "<number>"
        elif as_template and word in decontamination.UNIT_WORDS.split():
            token = "<unit>"
        elif (
            as_template
            and match.group()[0].isupper()
            and word not in decontamination.OPENING_WORDS.split()
        ):
            token = "<name>"
        if not (
            tokens
            and tokens[-1][0] == token != word
            and text[prev_end : match.start()] in list(" -'/:")
        ):
            tokens.append((token, [], []))
        tokens[-1][1].append(word)
        tokens[-1][2].append(word_index)
        prev_end = match.end()
    return tokens


def count_matched_words(item_text, doc_text):
    """Count the benchmark item's words covered by a matching window, over all alignments of the two texts."""
    matched_indices = set()
    for as_template in (False, True):
        item_tokens = tokenize_with_word_indices(item_text, as_template)
        doc_tokens = tokenize_with_word_indices(doc_text, as_template)
        for shift in range(-len(item_tokens), len(doc_tokens)):
            pairs = list(
                zip(item_tokens[max(-shift, 0) :], doc_tokens[max(shift, 0) :])
            )
            windows = [pairs[n : n + 8] for n in range(len(pairs) - 7)]
            windows = [
                window for window in windows if all(a[0] == b[0] for a, b in window)
            ]
            windows = [
                window
                for window in windows
                if sum(a[0][0] != "<" for a, _ in window) >= 4
            ]
            substitutions = {
                (*a[1], "is", *b[1]): tuple(a[1])
                for window in windows
                for a, b in window
            }
            for window in windows:
                if len(substitutions) == len(set(substitutions.values())) or all(
                    a[1] == b[1] for a, b in window
                ):
                    matched_indices.update(
                        word_index for a, _ in window for word_index in a[2]
                    )
    return len(matched_indices)


def test_detects_multiword_substitutions_and_matches_brute_force(spark):
    rng = random.Random(9)
    names = ["Mary Ann", "Jean-Luc O'Neil", "Ana Maria Lopez Garcia", "Bo"]
    numbers = ["twenty-five", "two hundred six", "1,200", "3/4", "7"]

    def generate_variant(consistent):
        name = rng.choice(names)
        count = rng.choice(numbers)
        second_mention = (
            (name, count) if consistent else (rng.choice(names), rng.choice(numbers))
        )
        text = QUESTION_TEMPLATE.format(
            name,
            rng.choice(numbers),
            count,
            second_mention[0],
            rng.choice(["km", "miles"]),
            second_mention[1],
        )
        return text.replace("7 km", "7km")

    texts = [generate_variant(True) for _ in range(60)] + [
        apply_random_edits(rng, generate_variant(False), n % 3) for n in range(90)
    ]
    rows = [
        (n, f"Homework, Part Two: {text} Show your work.")
        for n, text in enumerate(texts)
    ]
    rows.append(
        (
            -1,
            QUESTION_TEMPLATE.format(
                "Tom", 3, "one hundred and five", "Tom", "km", "one hundred and five"
            ),
        )
    )
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
    )
    matched_words = dict(result_df.select("doc_id", "matched_words").collect())
    assert [matched_words[n] for n in range(-1, 60)] == [21] * 61
    expected = [
        count if (count := count_matched_words(BENCHMARK_ITEM, text)) >= 13 else 0
        for _, text in rows[:-1]
    ]
    assert [matched_words[n] for n in range(150)] == expected and expected.count(0) > 20


def test_ignores_shared_instruction_and_handles_extreme_item_lengths(spark):
    rng = random.Random(10)
    instruction = "read the following question with care and then answer it in a single word without giving reasons"
    items = [(n, f"{instruction} {generate_prose(rng, 20)}") for n in range(300)] + [
        (300, generate_prose(rng, 20_000)),
        (301, "a b c"),
    ]
    rows = [
        (n, f"{generate_prose(rng, 10)} {instruction} {generate_prose(rng, 10)}")
        for n in range(100)
    ]
    rows += [(100, items[7][1]), (101, " ".join(items[300][1].split()[15_000:15_020]))]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    contaminated_df = find_contamination(documents(spark, rows), benchmark_df).where(
        "contaminated"
    )
    assert {row.doc_id: row.item_ids for row in contaminated_df.collect()} == {
        100: [7],
        101: [300],
    }
    assert collect_multiset(unmatchable_items(benchmark_df), "*") == {(301, "a b c"): 1}


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []),
        spark.createDataFrame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
