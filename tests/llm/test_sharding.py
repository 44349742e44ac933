import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cdcflow.llm.sharding import (
    admit,
    find_cut_edges,
    propagate_labels,
    shard_documents,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_prose


def test_quotas_allow_swaps_without_exceeding_shard_capacity():
    assert admit([(1, 0, 1, 5), (1, 1, 0, 5)], [10, 10], 10) == (
        {(0, 1): 1, (1, 0): 1},
        [10, 10],
    )
    assert admit([(3, 0, 1, 2), (2, 0, 1, 2), (9, 0, 1, 1)], [10, 8], 11) == (
        {(0, 1): 3},
        [7, 11],
    )
    assert admit([(1, 0, 1, 1)], [10, 30], 20) == ({}, [10, 30])


def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(spark):
    rng = random.Random(4)
    rows = [(n, generate_prose(rng, rng.randrange(5, 60))) for n in range(600)]
    rows += [(1000 + n, rows[n % 40][1]) for n in range(100)]
    rows += [(2000 + n, "a third of all rows " * 10) for n in range(350)]
    rows += [row for row in generate_edge_case_rows(rng) if len(row[1] or "") < 1000]
    edges_df = spark.createDataFrame(
        [(100, 101), (101, 102), (103, 103), (104, None), (105, 77777)],
        "a long, b long",
    )
    assignments = shard_documents(documents(spark, rows), edges_df, shards=8).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in encoded
    )
    slots_by_shard = defaultdict(list)
    loads = Counter()
    shards_by_crc = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
        shards_by_crc[row.text_crc32].add(row.shard)
    assert sorted(slots_by_shard) == list(range(8)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = loads.total() / 8
    assert all(
        abs(load - mean) <= 0.01 * mean + max(row.size for row in assignments)
        for load in loads.values()
    )
    assert sum(len(shard_ids) > 1 for shard_ids in shards_by_crc.values()) <= 6
    assert len({row.shard for row in assignments if row.doc_id in (100, 101, 102)}) == 1


def test_label_propagation_cuts_few_edges_in_clustered_graph(spark):
    rng = random.Random(8)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(5)
    ]
    nodes_df = spark.range(400).selectExpr("id AS node", "1L AS size")
    assignments_df = propagate_labels(
        nodes_df,
        spark.createDataFrame(edges, "a long, b long"),
        shards=4,
        slack=0.1,
        passes=5,
    )
    shard_by_node = dict(assignments_df.select("node", "shard").collect())
    assert (
        len(shard_by_node) == 400
        and max(Counter(shard_by_node.values()).values()) <= 110
    )
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.15 * len(
        edges
    )


@pytest.mark.parametrize("groups", [400, 4000])
def test_small_groups_are_not_split_when_every_document_has_duplicates(spark, groups):
    rng = random.Random(groups)
    texts = [f"{n} {generate_prose(rng, rng.randrange(20, 60))}" for n in range(groups)]
    shards_by_crc, loads = defaultdict(set), Counter()
    for row in shard_documents(documents(spark, list(enumerate(texts * 5)))).collect():
        shards_by_crc[row.text_crc32].add(row.shard)
        loads[row.shard] += row.size
    assert [len(shard_ids) for shard_ids in shards_by_crc.values()] == [1] * groups
    mean = loads.total() / 16
    max_group_size = 5 * max(len(text.encode()) + 1 for text in texts)
    assert len(loads) == 16 and all(
        abs(load - mean) <= 0.01 * mean + max_group_size for load in loads.values()
    )


def test_finds_minimum_balanced_cut_of_small_graph(spark):
    edges = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    min_cut = min(
        sum((a in side) != (b in side) for a, b in edges)
        for n in (4, 5)
        for side in combinations(range(10), n)
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assignments_df = propagate_labels(
        spark.range(10).selectExpr("id AS node", "1L AS size"),
        edges_df,
        shards=2,
        slack=0.2,
    )
    assert find_cut_edges(assignments_df, edges_df).count() == min_cut


def test_handles_single_large_document_and_empty_input(spark):
    (row,) = shard_documents(documents(spark, [(1, "x" * 10**6)])).collect()
    assert (row.size, row.slot) == (10**6 + 1, 0)
    assert shard_documents(documents(spark, [])).isEmpty()
