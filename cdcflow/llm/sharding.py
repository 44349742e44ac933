"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked nodes are initially distributed evenly. In each pass, a node proposes a move to the shard with most of its
neighbours, and quotas for each pair of shards accept the best moves that keep every shard within capacity. Once the
shards are full, single-node moves stall, so small connected components that are still split are moved as a unit.
Isolated nodes are assigned last to balance the shards. Only shard-level aggregates are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Interim
from cdcflow.llm.rows import doc_id, text_or_empty
from cdcflow.operators.graphs import connected_components
from cdcflow.operators.joins import join_on

logger = logging.getLogger(__name__)

# Moves are ranked by gain (capped at _TIERS), then by one of _LOTS hash buckets, to allow fine-grained quota cutoffs.
_TIERS, _LOTS = 8, 64
_RANGES_PER_PARTITION = 16


def _running_total(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the preceding rows in each group, ordered by a hash of ``node``.

    The window is partitioned by hash range and the range totals are summed separately, so no task holds a whole group.
    """
    bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _RANGES_PER_PARTITION
    ).bit_length()
    bucketed = df.withColumns({"weight": weight, "order": F.xxhash64("node")})
    bucketed = bucketed.withColumn("range", F.shiftright("order", 64 - bits))
    keys = [*group_cols, "range"]

    def sum_preceding(
        partition_cols: Sequence[str | Column], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("weight").over(window) - F.col("weight")

    totals = bucketed.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    range_offsets = totals.select(
        *keys,
        sum_preceding(group_cols or [F.pmod("range", F.lit(1))], "range").alias(
            "start"
        ),
    )
    with_offsets = bucketed.withColumn(
        "inside", sum_preceding(keys, "order", "node")
    ).join(range_offsets, keys)
    return with_offsets.select(
        *df.columns, (F.col("start") + F.col("inside")).alias("before")
    )


def _allocate_shard_capacity(loads: Sequence[int], total_size: int) -> list[float]:
    """Split ``total_size`` across shards so that the least loaded ones end up with equal loads (water-filling)."""
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0.0) for load in loads]


def _assign_shards(
    nodes: DataFrame, loads: Sequence[int], total_size: int
) -> DataFrame:
    """Assign each node a ``shard`` by mapping cumulative node size onto the capacity allocated to each shard."""
    boundaries = F.lit(
        list(accumulate(_allocate_shard_capacity(loads, total_size)))[:-1]
    ).cast("array<double>")
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    return _running_total(nodes, [], F.col("size")).select(
        "node", "size", shard.alias("shard")
    )


def _get_shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [load_by_shard.get(shard, 0) for shard in range(shards)]


def _propose_moves(assignments: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the nodes that would cut fewer edges in another shard, with that ``target`` and the move's ``rank``."""
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbours = Interim(join_on(adjacency, neighbour_shards, ["neighbour"])).rows
    votes = join_on(
        neighbours.groupBy("node", "target").agg(F.count("*").alias("votes")),
        assignments,
        ["node"],
    )
    best = F.max(F.struct("votes", F.xxhash64("node", "target"), "target"))
    gain = best["votes"] - F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    priority = F.struct(
        (gain / F.sum("votes")).alias("share"), F.xxhash64("node").alias("draw")
    )
    moves = votes.groupBy("node", "size", "shard").agg(
        best["target"].alias("target"), gain.alias("gain"), priority.alias("priority")
    )
    moves = Interim(moves.where(F.col("gain") > 0)).rows

    # Two neighbours moving to each other's shard would only swap places, so defer the lower-priority move.
    neighbour_moves = moves.select(
        F.col("node").alias("neighbour"), F.col("priority").alias("theirs")
    )
    conflicts = join_on(
        join_on(neighbours, moves, ["node", "target"]), neighbour_moves, ["neighbour"]
    )
    deferred = (
        conflicts.where(F.col("theirs") > F.col("priority")).select("node").distinct()
    )
    rank = (F.least("gain", F.lit(_TIERS)) - 1) * _LOTS + F.pmod(
        F.xxhash64("node", "shard"), F.lit(_LOTS)
    )
    return join_on(moves, deferred, ["node"], "left_anti").select(
        "node", "size", "shard", "target", rank.alias("rank")
    )


def admit(
    move_totals: Sequence[tuple[int, int, int, int]],
    loads: Sequence[int],
    capacity: float,
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the lowest accepted rank for each ``(source, target)`` shard pair, and the loads after the moves.

    ``move_totals`` holds the proposed moves aggregated as ``(rank, source, target, size)``. All are accepted
    initially, so moves in opposite directions offset each other. Then each shard that exceeds both its capacity and
    its original load rejects its lowest-ranked incoming moves, until no such shard remains.
    """
    new_loads = list(loads)
    incoming = defaultdict(list)
    for rank, source, target, size in sorted(move_totals, reverse=True):
        incoming[target].append((rank, source, size))
        new_loads[source], new_loads[target] = (
            new_loads[source] - size,
            new_loads[target] + size,
        )
    while overloaded := [
        shard
        for shard, load in enumerate(new_loads)
        if load > max(capacity, loads[shard])
    ]:
        for shard in overloaded:
            _, source, size = incoming[shard].pop()
            new_loads[source], new_loads[shard] = (
                new_loads[source] + size,
                new_loads[shard] - size,
            )
    return {
        (source, target): rank
        for target, accepted in incoming.items()
        for rank, source, _ in accepted
    }, new_loads


def find_cut_edges(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``(a, b)`` edges whose endpoints are in different shards, given ``(node, shard)`` assignments."""
    for endpoint in ("a", "b"):
        edges = join_on(
            edges,
            assignments.select(
                F.col("node").alias(endpoint), F.col("shard").alias(f"shard_{endpoint}")
            ),
            [endpoint],
        )
    return edges.where("shard_a != shard_b").select("a", "b")


def _colocate_split_components(
    assignments: DataFrame, edges: DataFrame, shards: int, max_size: float
) -> DataFrame:
    """Reassign each connected component that spans shards and is no larger than ``max_size`` to a single shard."""
    members = join_on(assignments, connected_components(edges), ["node"], "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    components = members.groupBy(F.col("component").alias("node"))
    components = components.agg(
        F.sum("size").alias("size"), (F.min("shard") < F.max("shard")).alias("is_split")
    )
    split_components = Interim(
        components.where(F.col("is_split") & (F.col("size") <= max_size))
    ).rows
    total_size = split_components.agg(F.sum("size")).collect()[0][0]
    if not total_size:
        return assignments
    unchanged = join_on(
        members,
        split_components.select(F.col("node").alias("component")),
        ["component"],
        "left_anti",
    )
    targets = _assign_shards(
        split_components, _get_shard_loads(unchanged, shards), total_size
    ).selectExpr("node AS component", "shard AS home")
    reassigned = join_on(members, targets, ["component"], "left")
    return Interim(
        reassigned.select("node", "size", F.coalesce("home", "shard").alias("shard"))
    ).rows


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int = 16,
    slack: float = 0.01,
    passes: int = 10,
    max_component_ratio: float = 0.1,
) -> DataFrame:
    """Assign a ``shard`` to each distinct ``(node, size)`` so that few of the undirected ``(a, b)`` edges are cut.

    A connected component of up to ``max_component_ratio`` times the mean shard load is never split. Larger ones may
    be, because no single move takes a shard above ``1 + slack`` times the mean. Loads deviate from the mean by at most
    that margin, or by roughly the size of the largest node or colocated component.

    Ties are broken deterministically by hash. Self-loops, duplicate edges and edges with a null or unknown endpoint
    are ignored. Stops after ``passes`` passes, or when no node can move, and logs the number of remaining cut edges;
    :func:`find_cut_edges` lists them. Up to 512 aggregates per shard pair are collected to the driver.
    """
    valid_edges = edges.where(F.col("a") != F.col("b")).select("a", "b")
    adjacency = Interim(
        valid_edges.union(valid_edges.select("b", "a"))
        .toDF("node", "neighbour")
        .distinct()
    ).rows
    linked_nodes = adjacency.select("node", F.lit(True).alias("is_linked")).distinct()
    nodes = Interim(
        join_on(nodes.select("node", "size"), linked_nodes, ["node"], "left")
    ).rows
    total_sizes = defaultdict(
        int, nodes.groupBy("is_linked").agg(F.sum("size")).collect()
    )
    mean_load = sum(total_sizes.values()) / shards

    assignments = Interim(
        _assign_shards(nodes.where("is_linked"), [0] * shards, total_sizes[True])
    ).rows
    loads = _get_shard_loads(assignments, shards)
    for _ in range(passes):
        moves = Interim(_propose_moves(assignments, adjacency)).rows
        move_totals = (
            moves.groupBy("rank", "shard", "target").agg(F.sum("size")).collect()
        )
        cutoffs, loads = admit(move_totals, loads, (1 + slack) * mean_load)
        if not cutoffs:
            break
        min_ranks = [
            cutoffs.get(divmod(pair, shards), _TIERS * _LOTS)
            for pair in range(shards * shards)
        ]
        accepted = moves.where(
            F.col("rank") >= F.lit(min_ranks)[F.col("shard") * shards + F.col("target")]
        )
        reassigned = join_on(
            assignments, accepted.select("node", "target"), ["node"], "left"
        )
        assignments = Interim(
            reassigned.select(
                "node", "size", F.coalesce("target", "shard").alias("shard")
            )
        ).rows

    unique_edges = adjacency.where("node < neighbour").toDF("a", "b")
    if not find_cut_edges(assignments, unique_edges).isEmpty():
        assignments = _colocate_split_components(
            assignments, unique_edges, shards, max_component_ratio * mean_load
        )
        loads = _get_shard_loads(assignments, shards)
        logger.info(
            "%d edges are left cut", find_cut_edges(assignments, unique_edges).count()
        )
    return assignments.union(
        _assign_shards(
            nodes.where(F.col("is_linked").isNull()), loads, total_sizes[None]
        )
    )


def shard_documents(
    docs: DataFrame, links: DataFrame | None = None, shards: int = 16
) -> DataFrame:
    """Partition ``(doc_id, text)`` rows into shards of nearly equal byte size, colocating linked documents.

    Documents with identical text are each linked to one representative, and ``links`` adds ``(a, b)`` pairs of ids.
    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, a contiguous
    zero-based index within each shard. See :func:`propagate_labels` for the balance guarantees.

    - Null text is treated as empty. A text larger than the mean shard size enlarges its shard by the excess.
    - Every input row gets its own slot, even with a null or duplicate ``doc_id``. Rows with the same id and text
      share a shard. Empty input produces empty output.
    - Other columns are ignored.
    """
    texts = docs.select(doc_id(), text_or_empty())
    fingerprints = texts.select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("content"),
    )
    unique_docs = fingerprints.groupBy(*fingerprints.columns).agg(
        F.count("*").alias("copies")
    )
    unique_docs = Interim(
        unique_docs.withColumn("node", F.xxhash64("content", "text_crc32", "doc_id"))
    ).rows

    content_keys = ["content", "text_crc32", "size"]
    representatives = (
        unique_docs.groupBy(*content_keys)
        .agg(F.min("node").alias("b"), F.count("*").alias("members"))
        .where("members > 1")
    )
    edges = join_on(unique_docs, representatives, content_keys).select(
        F.col("node").alias("a"), "b"
    )
    if links is not None:
        for endpoint in ("a", "b"):
            links = join_on(
                links.select("a", "b"),
                unique_docs.select(F.col("doc_id").alias(endpoint), "node"),
                [endpoint],
            )
            links = links.withColumn(endpoint, F.col("node"))
        edges = edges.union(links.select("a", "b"))
    nodes = unique_docs.groupBy("node").agg(
        F.sum(F.col("size") * F.col("copies")).alias("size")
    )
    assignments = propagate_labels(nodes, edges, shards).select("node", "shard")

    with_offsets = _running_total(
        Interim(unique_docs.join(assignments, "node")).rows, ["shard"], F.col("copies")
    )
    slots = F.explode(F.sequence("before", F.col("before") + F.col("copies") - 1))
    return with_offsets.select(
        "doc_id", "size", "text_crc32", "shard", slots.alias("slot")
    )
