import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cdcflow.llm.differencing import balance
from cdcflow.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    plan_windows,
)
from cdcflow.llm.queries import packed_sequences
from cdcflow.llm.token_ids import Encoder, read_tokenizer
from tests.llm.corpus import documents, generate_edge_case_rows, generate_prose

FRAGMENTS = [
    "a",
    "B",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "ll",
    ".",
    "1",
    "é",
    "🙂",
    "\0",
    "\x1c",
]


@cache
def encoders(name="byte_bpe_50k.json"):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(name))
    reference_tokenizer.encode_special_tokens = True
    return (
        Encoder(read_tokenizer(name)),
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


def reference_karmarkar_karp(sizes, n_bins):
    partitions = [[0] * (n_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


def filled_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            prev_piece.length for prev_piece in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, reference_encode = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize("count", [1, 2, 3, 17, 80])
def test_balance_matches_reference_karmarkar_karp(count):
    sizes = random.Random(count).sample(range(1, 10**12), 60)
    windows = balance(sizes, count)
    assert sorted(load for load, _ in windows) == reference_karmarkar_karp(sizes, count)
    assert sorted(item for _, items in windows for item in items) == list(range(60))
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def test_adds_windows_before_splitting_pieces():
    assert sorted(plan_windows([6] * 3, PackingConfig(10, max_padding=1))) == [
        [(n, 0, 6)] for n in range(3)
    ]
    assert len(plan_windows([6, 4, 5, 5], PackingConfig(10, max_padding=1))) == 2


@pytest.mark.parametrize(
    "lengths", [[600] * 500, [1023] * 300, [513, 514] * 200, list(range(1, 1024))]
)
def test_adversarial_lengths_stay_within_padding_limit(lengths):
    windows = plan_windows(lengths, PackingConfig())
    assert len(windows) <= ceil(1.01 * sum(lengths) / 1024)
    assert all(sum(length for _, _, length in window) <= 1024 for window in windows)
    packed_lengths = [0] * len(lengths)
    for piece_index, start, length in sorted(
        part for window in windows for part in window
    ):
        assert start == packed_lengths[piece_index] and length > 0
        packed_lengths[piece_index] += length
    assert packed_lengths == lengths


def test_assembled_sequences_preserve_all_token_ids(spark):
    rng = random.Random(5)
    config = PackingConfig(capacity=64, end_id=7, pool_pieces=100)
    rows = [(n, generate_prose(rng, rng.randrange(80))) for n in range(200)] + [
        (300, " a" * 63),
        *generate_edge_case_rows(rng),
    ]
    rows += [(400, " copy" * 37)] * 100
    pieces_df = pack_documents(documents(spark, rows), read_tokenizer(), config)
    sequences = filled_sequences(pieces_df.collect(), 64)
    actual = Counter()
    assembled_rows = assemble_sequences(pieces_df, 64, pad_id=9).collect()
    for row in assembled_rows:
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert token_ids[row.n_tokens :] == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )
        for piece in row.pieces:
            actual.update(
                (piece.doc_id, piece.start + n, token_ids[piece.offset + n])
                for n in range(piece.length)
            )
    reference_encode = encoders()[1]
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*reference_encode(text), 7])
    )
    assert len(assembled_rows) == len(sequences) < 1.01 * actual.total() / 64


def test_query_packs_all_documents_within_padding_limit(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference_encode = encoders()[1]
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 0], "<u4")
        for row in rows
    }
    pieces = packed_sequences(spark, str(data_dir)).collect()
    packed_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len(filled_sequences(pieces, 1024)) * 1024 < 1.01 * packed_lengths.total()


def test_empty_input(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), read_tokenizer())
    ).isEmpty()
