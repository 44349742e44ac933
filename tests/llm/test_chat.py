"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cdcflow.llm.chat import (
    PART_TYPE,
    format_conversations,
    extract_masked_texts,
    parse_turns,
    text_parts,
)
from tests.llm.corpus import has_python_udf

TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        part("text", "Compare é"),
        part("image", uri="a.png", width=56, height=57),
        part("audio", seconds=2.0),
    ]
    answer = [
        part("document", uri="b.pdf", pages=2),
        part(None, "Done."),
        part("hologram"),
        part("image"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)],
        TURN_SCHEMA,
    )
    formatted_df = format_conversations(turns_df)
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\nCompare é\n<|image:1|>\n<|audio:2|><|im_end|>\n"
        "<|im_start|>assistant\n<|document:3|>\nDone.\n<|attachment:4|>\n<|image:5|><|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    formatted_bytes = row.formatted.encode()
    assert [
        (a.uri, formatted_bytes[a.start : a.end], a.n_tokens) for a in row.attachments
    ] == [
        ("a.png", b"<|image:1|>", 6),
        (None, b"<|audio:2|>", 50),
        ("b.pdf", b"<|document:3|>", 1536),
        (None, b"<|attachment:4|>", 1),
        (None, b"<|image:5|>", 1),
    ]
    assert [formatted_bytes[span.start : span.end] for span in row.loss_spans] == [
        b"Done."
    ]
    assert (row.n_turns, row.n_tokens) == (3, 6 + 50 + 1536 + 1 + 1 + 2 + 2 + 9)
    assert not has_python_udf(formatted_df)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "🙂",
        " ok",
        "<|image:1|>",
    ]
    roles = ["user", "assistant", "assistant", None, "odd\n<|role +%"]
    conv_ids = [1, 2, 3, None]
    turn_indices = [*range(12), None]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_indices),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n)),
        )
        for n in [0, 200_000, *rng.choices(range(9), k=200)]
    ]
    rows += [
        (4, 0, "assistant", None),
        (4, 1, "assistant", "again"),
        (4, 1, "assistant", "again"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumns(
        {"parts": text_parts(F.col("text")), "segment": F.lit("x"), "piece": F.lit(1)}
    )
    parsed_df = format_conversations(turns_df, segment_turns=5).select(
        "conv_id",
        "segment",
        parse_turns(F.col("formatted")),
        extract_masked_texts(F.col("formatted"), F.col("loss_spans")),
    )
    expected = defaultdict(list)
    for conv_id, turn, role, text in sorted(
        rows, key=lambda row: (row[1] or 0, row[2] or "", row[3] or "")
    ):
        expected[conv_id, None if turn is None else turn // 5].append(
            (role or "", text or "")
        )
    actual = {
        (conv_id, segment): (list(map(tuple, turns)), loss_texts)
        for conv_id, segment, turns, loss_texts in parsed_df.collect()
    }
    assert actual == {
        key: (turns, [text for role, text in turns if role == "assistant"])
        for key, turns in expected.items()
    }


def test_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()


def test_placeholder_numbering_continues_across_segments(spark):
    image_parts = [("image", None, "made-up.png", 28, 28, None, None)]
    rows = [
        (conv_id, turn, "user", image_parts)
        for conv_id in (1, None)
        for turn in (4095, 4096, 20_000, None)
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    actual = {
        (row.conv_id, row.segment): row.formatted
        for row in format_conversations(turns_df).collect()
    }
    assert actual == {
        (conv_id, segment): f"<|im_start|>user\n<|image:{number}|><|im_end|>\n"
        for conv_id in (1, None)
        for number, segment in enumerate((0, 1, 4, None), 1)
    }
