import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from cdcflow.llm.bpe import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks
from tests.llm.corpus import collect_multiset, documents, generate_edge_case_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def edge_case_rows():
    rng = random.Random(5)
    fragments = [
        "'re",
        "'",
        "r",
        "'ll",
        " ",
        "  ",
        "\n",
        " " * 40,
        "word",
        "é",
        "123",
        "!?",
        "🙂",
        "\x1c",
        "x" * 45,
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)]
    return [*enumerate([*texts, "<|endoftext|>"]), *generate_edge_case_rows(rng)]


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(32_768, 256), (23, 12), (50, 0)])
def test_chunked_encoding_matches_single_pass_and_round_trips(
    spark, ranks, chunk_chars, overlap
):
    rows = [
        row for row in edge_case_rows() if chunk_chars > 100 or len(row[1] or "") < 5000
    ]
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(reference_encoder.encode_ordinary(text or ""), "<u4")
        expected[
            doc_id, "start", len(token_ids), token_ids.tobytes(), (text or "").encode()
        ] += 1
    passthrough_cols = ["doc_id", "start", "n_tokens"]
    encoded_df = encode_texts(
        documents(spark, rows),
        ranks,
        passthrough_cols,
        chunk_chars=chunk_chars,
        overlap=overlap,
    )
    assert (
        collect_multiset(
            decode_tokens(encoded_df, ranks),
            "doc_id",
            "start",
            "n_tokens",
            "token_ids",
            "decoded",
        )
        == expected
    )


def test_decode_returns_raw_bytes(spark, ranks):
    partial_utf8_ids = np.array([ranks[b"\xf0"], ranks[b"\x9f"]], "<u4").tobytes()
    encoded_df = spark.createDataFrame(
        [(partial_utf8_ids,), (None,)], "token_ids binary"
    )
    assert collect_multiset(decode_tokens(encoded_df, ranks), "decoded") == {
        (b"\xf0\x9f",): 1,
        (b"",): 1,
    }


def test_empty_input(spark, ranks):
    assert decode_tokens(encode_texts(documents(spark, []), ranks), ranks).isEmpty()
