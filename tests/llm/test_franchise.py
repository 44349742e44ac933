"""Compare the blocked sampler with a reference Gibbs sampler that resamples one customer at a time.

Their averages take about a thousand sweeps to converge, so messages are shuffled in memory instead of by Spark jobs.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cdcflow.llm import arrays, blocks, franchise
from cdcflow.llm.franchise import RestaurantFranchise, PitmanYorConfig

UNKNOWN, BEGIN, WORDS = 0, 1, [2, 3, 1 << 32 | 2]


class FakeTable(list):
    """In-memory test double for materialized blocks or shuffle messages."""

    rows = property(lambda self: self)

    def limit(self, count):
        return FakeTable(self[:count])

    def discard(self):
        self.clear()


def send(sender, receivers, contents):
    return [
        (receiver, sender, contents[receivers == receiver])
        for receiver in set(receivers.tolist())
    ]


def receive(messages, block_id):
    received = sorted(
        (message for message in messages.parcels if message[0] == block_id),
        key=lambda message: message[1],
    )
    senders = np.array(
        [sender for _, sender, contents in received for _ in contents], np.int64
    )
    return (
        np.concatenate(
            [np.empty(0, messages.dtype), *[contents for _, _, contents in received]]
        ),
        senders,
    )


def visit(stored, work, schema, *mails):
    blocks_by_id = {
        block_id: {name: values.copy() for name, values in block.items()}
        for block_id, block, _ in stored
    }
    block_ids = set(blocks_by_id).union(
        message[0] for messages in mails for message in messages.parcels
    )
    return FakeTable(
        row
        for n in block_ids
        for row in work(
            n, blocks_by_id.get(n, {}), *[receive(messages, n) for messages in mails]
        )
    )


@pytest.fixture
def in_memory(monkeypatch):
    fakes = {
        "send": send,
        "visit": visit,
        "map_blocks": visit,
        "pack": lambda block_id, block, weight=0: [(block_id, block, weight)],
        "by_bucket": lambda messages, work, schema: visit(
            [], lambda n, _, received: work(n, *received), schema, messages
        ),
        "total_weight": lambda stored: sum(weight for _, _, weight in stored),
    }
    for name, fake in fakes.items():
        monkeypatch.setattr(blocks, name, fake)
    monkeypatch.setattr(franchise, "Interim", FakeTable)
    monkeypatch.setattr(
        franchise,
        "_total_mass",
        lambda state, mass_fn: sum(mass_fn(n, block).sum() for n, block, _ in state),
    )


def reference_gibbs_sampler(train_ngrams, query_ngrams, model, n_sweeps):
    """Return the mean predictive probability of each query n-gram, tracking every table's size (Teh, 2006)."""
    rng = random.Random(0)
    seating = defaultdict(lambda: defaultdict(list))

    def get_table_weights(context, word):
        """Return the unnormalized weights of the word's tables and a new table, plus the normalizing constant."""
        discount, strength = (
            (model.discount, model.strength)
            if context
            else (model.parent_discount, model.parent_strength)
        )
        table_sizes = [size for tables in seating[context].values() for size in tables]
        parent_prob = (
            predict_prob(context[1:], word) if context else 1 / (len(WORDS) + 1)
        )
        new_table_weight = (strength + discount * len(table_sizes)) * parent_prob
        return [size - discount for size in seating[context][word]] + [
            new_table_weight
        ], strength + sum(table_sizes)

    def predict_prob(context, word):
        weights, normalizer = get_table_weights(context, word)
        return sum(weights) / normalizer

    def add_customer(context, word):
        tables = seating[context][word]
        (table,) = rng.choices(
            range(len(tables) + 1), get_table_weights(context, word)[0]
        )
        if table == len(tables):
            tables.append(0)
            if context:
                add_customer(context[1:], word)
        tables[table] += 1

    def remove_customer(context, word):
        tables = seating[context][word]
        (table,) = rng.choices(range(len(tables)), tables)
        tables[table] -= 1
        if not tables[table]:
            del tables[table]
            if context:
                remove_customer(context[1:], word)

    for ngram in train_ngrams:
        add_customer(ngram[:-1], ngram[-1])
    samples = []
    for _ in range(n_sweeps):
        for ngram in train_ngrams:
            remove_customer(ngram[:-1], ngram[-1])
            add_customer(ngram[:-1], ngram[-1])
        samples.append([predict_prob(ngram[:-1], ngram[-1]) for ngram in query_ngrams])
    return np.mean(samples[100:], axis=0)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_mean_predictions_match_reference_gibbs_sampler(in_memory, order):
    model = PitmanYorConfig(
        order, discount=0.7, strength=0.5, parent_strength=1.0, burn_in=30, samples=1000
    )
    tokens = (
        [BEGIN] * (order - 1) + random.Random(1).choices(WORDS, [6, 3, 1], k=24) + WORDS
    )
    counts = Counter(
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    )
    contexts = {ngram[:-1] for ngram in counts} | {
        (UNKNOWN, *ngram[1:-1]) for ngram in counts
    }
    query_ngrams = [
        (*context, word) for context in sorted(contexts) for word in (UNKNOWN, *WORDS)
    ]

    records = blocks.records(
        model.gram_type,
        words=np.array(query_ngrams),
        count=[counts[ngram] for ngram in query_ngrams],
    )
    shards = blocks.assign_buckets(
        arrays.mix64(records["words"][:, -2] * arrays.GOLDEN + records["words"][:, -1]),
        2,
    )
    scores = RestaurantFranchise(
        blocks.ShuffleMessages(send(0, shards, records), model.gram_type),
        2,
        len(WORDS),
        model,
    ).scores()
    actual = np.empty(len(query_ngrams))
    actual[np.argsort(shards, kind="stable")] = (
        10 ** receive(blocks.ShuffleMessages(scores, franchise.SCORE), 0)[0]["score"]
    )

    assert set(shards) == {0, 1}
    assert actual.reshape(len(contexts), -1).sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert actual == pytest.approx(
        reference_gibbs_sampler(list(counts.elements()), query_ngrams, model, 3000),
        abs=0.015,
    )


@pytest.mark.parametrize("largest", [1, 50, 2**31 - 1])
def test_distinct_pairs_matches_numpy_for_small_and_large_indices(largest):
    pairs = (
        np.random.default_rng(0)
        .integers(largest, size=(300, 2), dtype=np.int32)
        .repeat(2, axis=0)
    )
    firsts, seconds, inverse = franchise.distinct_pairs(*pairs.T)
    unique_pairs = np.column_stack([firsts, seconds])
    assert (
        unique_pairs.tolist() == np.unique(pairs, axis=0).tolist()
        and (unique_pairs[inverse] == pairs).all()
    )
