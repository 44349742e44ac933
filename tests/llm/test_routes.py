"""Tests for multi-hop shuffle routing. All records and texts are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cdcflow.llm import blocks, routes
from cdcflow.llm.blocks import PARCEL_SCHEMA, ShuffleMessages
from cdcflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cdcflow.llm.pitman_yor import PitmanYorConfig, score_documents
from cdcflow.llm.repeats import RepeatSearchConfig, remove_repeats
from cdcflow.llm.routes import FAN_OUT, Route
from cdcflow.llm.word_model import fit_word_model
from tests.llm.corpus import documents, apply_random_edits, generate_prose

RECORD_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])
# Number of distinct trigrams per block, and number of buckets needed for a terabyte of text.
BLOCK_KEYS, TERABYTE = 560_000, 170_000


def to_arrow_table(messages):
    int_fields = [(name, pa.int64()) for name in ("receiver", "sender", "size")]
    return pa.table(
        messages,
        schema=pa.schema(
            [*int_fields, ("is_squeezed", pa.bool_()), ("body", pa.binary())]
        ),
    )


def block_parcels(buckets):
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, BLOCK_KEYS, np.uint64))
    records = blocks.records(
        RECORD_DTYPE, key=blocks.short_keys(keys, buckets), count=np.ones(BLOCK_KEYS)
    )
    return to_arrow_table(
        blocks.send(7 << 32, blocks.assign_buckets(keys, buckets), records)
    )


@pytest.mark.parametrize("buckets", [TERABYTE // 30, TERABYTE, 100 * TERABYTE])
def test_shuffle_rows_and_bytes_per_block_are_bounded(buckets):
    direct = block_parcels(buckets)
    relayed = to_arrow_table(
        blocks.forward_envelopes(
            blocks.to_envelopes(direct, RECORD_DTYPE), Route.over(buckets), 1
        )
    )
    assert relayed.num_rows <= FAN_OUT < direct.num_rows
    assert relayed.nbytes < min(direct.nbytes, 2 * block_parcels(100).nbytes)
    assert np.sum(relayed["size"]) == BLOCK_KEYS


@pytest.mark.parametrize(
    ("receivers", "hops"), [(1, 1), (8, 1), (9, 2), (64, 2), (65, 3), (500, 3)]
)
def test_every_hop_respects_fan_out_limit(monkeypatch, receivers, hops):
    monkeypatch.setattr(routes, "FAN_OUT", 8)
    route = Route.over(receivers)
    senders, targets = (
        grid.ravel()
        for grid in np.meshgrid(np.arange(receivers) << 32, np.arange(receivers))
    )
    layers = [
        senders,
        *[route.stops(senders, targets, hop) for hop in range(1, route.hops + 1)],
    ]
    assert route.hops == hops and layers[-1].tolist() == targets.tolist()
    for src, dst in pairwise(layers):
        edges = np.unique(np.column_stack([src, dst]), axis=0)
        assert np.unique(edges[:, 0], return_counts=True)[1].max() <= 8


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_shuffle_sorts_by_sender_and_preserves_record_order(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(routes, "FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    sizes = {5: 3000, 2: 3, 9 << 32: 40, 1: 1500, 7: 0}
    targets = {
        sender: np.sort(rng.integers(0, 8, size)) for sender, size in sizes.items()
    }
    sent = {
        n: blocks.records(RECORD_DTYPE, key=rng.permutation(size), count=np.zeros(size))
        for n, size in sizes.items()
    }
    message_table = pa.concat_tables(
        to_arrow_table(blocks.send(n, targets[n], sent[n])) for n in sizes
    )
    messages = ShuffleMessages(
        spark.createDataFrame(message_table, PARCEL_SCHEMA).repartition(3),
        RECORD_DTYPE,
        8,
    )

    def describe_bucket(bucket, records, senders):
        return {
            "bucket": [bucket],
            "keys": [records["key"].tolist()],
            "senders": [senders.tolist()],
        }

    actual = blocks.by_bucket(
        messages, describe_bucket, "bucket long, keys array<long>, senders array<long>"
    ).collect()
    assert {
        row.bucket: list(zip(row.senders, row["keys"], strict=True)) for row in actual
    } == {
        bucket: [
            (n, key)
            for n in sorted(sizes)
            for key in sent[n]["key"][targets[n] == bucket].tolist()
        ]
        for bucket in range(8)
    }


def word_perplexities(docs):
    return fit_word_model(docs, 2, 4000, 700).score(docs, 4000)


def kept_texts(docs):
    return remove_repeats(
        docs, RepeatSearchConfig(block_bytes=4000, bucket_bytes=4000)
    ).select("doc_id", "kept")


def model_scores(docs):
    config = PitmanYorConfig(burn_in=0, samples=1, block_bytes=4000, shard_tokens=700)
    return score_documents(docs.withColumn("held_out", docs.doc_id % 5 == 0), config)


def copy_groups(docs):
    config = SimilarityConfig(
        pivot_passes=0, block_bytes=4000, bucket_bytes=4000, block_tokens=250
    )
    return find_near_duplicate_groups(docs, config)


@pytest.mark.parametrize(
    "operator", [word_perplexities, kept_texts, model_scores, copy_groups]
)
def test_multi_hop_shuffle_matches_direct_shuffle(spark, monkeypatch, operator):
    rng = random.Random(3)
    texts = [generate_prose(rng, 100) for _ in range(12)]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *texts,
                    *[apply_random_edits(rng, text, 1) for text in texts[:8]],
                    None,
                    "",
                ]
            )
        ),
    )
    expected = sorted(operator(docs).collect())
    receiver_counts = []
    original_last_hop = blocks._last_hop
    monkeypatch.setattr(routes, "FAN_OUT", 2)
    monkeypatch.setattr(
        blocks,
        "_last_hop",
        lambda messages: receiver_counts.append(messages.spread)
        or original_last_hop(messages),
    )
    assert sorted(operator(docs).collect()) == expected
    assert Route.over(max(receiver_counts)).hops > 1
