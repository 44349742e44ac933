"""Exact Jaccard similarity join on word shingles, and the near-duplicate groups it produces.

Identical texts are deduplicated before the join. Shingles are counted across the corpus: a shingle that occurs once
cannot be in any intersection, so texts with too many unique shingles are pruned. The remaining texts are indexed and
probed with :mod:`cdcflow.llm.signatures`, and every candidate pair is verified against its shingle sets.

Grouping avoids comparing all pairs. A pivot pass verifies each text against only two candidates, the highest ranked
and the most representative, which connects most of a group. The final pass is exhaustive, but each text only probes
groups ranked above its own, so cross-group pairs are considered once and pairs within a group are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import PARCEL_SCHEMA, Block, Columns, Interim, ShuffleMessages
from cdcflow.llm.rows import doc_id, look_up, text_or_empty
from cdcflow.llm.signatures import Probes, difference_budget, build_postings
from cdcflow.operators.graphs import connected_components
from cdcflow.operators.joins import join_on

# Groups are ordered by rank, which holds a priority in the high bits and the group's node id in the low bits.
_NODE_BITS = 55
_TILE_MEMBERS = 256
_CHEAP_LOOKUPS = 256
_LISTED = np.dtype([("key", "u4"), ("count", "u4"), ("top", "i8")])
_LIST = np.dtype([("count", "u4"), ("top", "i8")])
_ReceivedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and Jaccard threshold in ``percent``. The other fields only affect performance."""

    width: int = 5
    percent: int = 80
    pivot_passes: int = 3
    block_bytes: int = 4 << 20
    bucket_bytes: int = 12 << 20
    block_tokens: int = 150_000


def _build_shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their text indices, sorted by hash."""
    words, offsets = arrays.word_hashes(
        arrays.lower_ascii(block["text"]), block["offsets"]
    )
    starts, text_indices = arrays.window_starts(offsets, width)
    short_texts = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < width))
    short_hashes = arrays.hash_spans(
        words.view(np.uint8), offsets[short_texts] * 8, offsets[short_texts + 1] * 8
    )
    hashes = np.append(arrays.window_hashes(words, width)[starts], short_hashes)
    text_indices = np.append(text_indices, short_texts)
    order = np.argsort(hashes, kind="stable")
    order = order[arrays.run_offsets(hashes[order], text_indices[order])[:-1]]
    return hashes[order], text_indices[order]


def _build_text_block(rows: pa.RecordBatch) -> tuple[Block, int]:
    text, offsets = arrays.to_byte_buffers(rows["text"])
    return {
        "text": text,
        "offsets": offsets,
        "digests": arrays.to_byte_buffers(rows["digest"])[0],
    }, len(text)


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, _ = _build_shingle_sets(block, width)
    run_offsets = arrays.run_offsets(hashes)
    return hashes[run_offsets[:-1]], np.diff(run_offsets)


def _find_shared_shingles(
    number: int, block: Block, counted: _ReceivedRecords, similarity: SimilarityConfig
) -> Columns:
    (hashes, text_indices), n_texts = (
        _build_shingle_sets(block, similarity.width),
        len(block["offsets"]) - 1,
    )
    is_shared = np.repeat(counted[0]["count"] > 1, np.diff(arrays.run_offsets(hashes)))
    sizes = np.bincount(text_indices, minlength=n_texts)
    n_shared = np.bincount(text_indices[is_shared], minlength=n_texts)
    can_link = (sizes > 0) & (
        difference_budget(n_shared, sizes - n_shared, similarity.percent) >= 0
    )
    selected = np.flatnonzero(is_shared & can_link[text_indices])
    tokens = hashes[selected[np.argsort(text_indices[selected], kind="stable")]].view(
        np.int64
    )
    return {
        "digest": arrays.to_binary_array(block["digests"], np.arange(n_texts + 1) * 32),
        "n_shingles": sizes,
        "can_link": can_link,
        "unique": sizes - n_shared,
        "tokens": arrays.to_list_array(
            tokens, arrays.sizes_to_offsets(n_shared * can_link)
        ),
    }


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _build_set_table(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a ``node`` id to each distinct text. Where ``can_link`` is true, ``tokens`` holds its shared shingles."""
    texts = docs.select(_text_digest().alias("digest"), text_or_empty()).dropDuplicates(
        ["digest"]
    )
    text_blocks, total_bytes = blocks.store_blocks(
        texts, _build_text_block, "text", similarity.block_bytes
    )
    buckets = blocks.bucket_count(total_bytes, similarity.bucket_bytes)
    stored_counts, counts = blocks.count_keys(
        text_blocks.rows, partial(_count_shingles, width=similarity.width), buckets, 2
    )
    schema = "digest binary, n_shingles long, can_link boolean, unique long, tokens array<long>"
    shingles = blocks.visit(
        text_blocks.rows,
        partial(_find_shared_shingles, similarity=similarity),
        schema,
        counts,
    )
    sets = Interim(shingles.withColumn("node", F.monotonically_increasing_id())).rows
    text_blocks.discard()
    stored_counts.discard()
    return sets


def _build_set_block(rows: pa.RecordBatch) -> tuple[Block, int]:
    tokens = rows["tokens"].flatten().to_numpy().view(np.uint64)
    block = {
        "tokens": tokens,
        "offsets": arrays.sizes_to_offsets(rows["tokens"].value_lengths().to_numpy()),
    }
    return block | {
        name: rows[name].to_numpy() for name in rows.column_names if name != "tokens"
    }, len(tokens)


def _build_index_keys(
    block: Block, percent: int
) -> tuple[Probes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's probes, distinct keys, probe key indices, posting key indices and posting set indices."""
    probes, (posting_keys, posting_sets) = Probes.of(block, percent), build_postings(
        block, percent
    )
    keys, key_indices = np.unique(
        np.append(probes.keys, posting_keys), return_inverse=True
    )
    return (
        probes,
        keys,
        key_indices[: len(probes.keys)],
        key_indices[len(probes.keys) :],
        posting_sets,
    )


def _max_rank_by_key(
    key_indices: np.ndarray, ranks: np.ndarray, size: int
) -> np.ndarray:
    max_ranks = np.zeros(size, np.int64)
    np.maximum.at(max_ranks, key_indices, ranks)
    return max_ranks


def _send_keys(number: int, block: Block, percent: int, buckets: int) -> Columns:
    _, keys, _, key_indices, posting_sets = _build_index_keys(block, percent)
    counts = np.bincount(key_indices, minlength=len(keys))
    max_ranks = _max_rank_by_key(key_indices, block["rank"][posting_sets], len(keys))
    key_stats = blocks.records(
        _LISTED, key=blocks.short_keys(keys, buckets), count=counts, top=max_ranks
    )
    return blocks.send(number, blocks.assign_buckets(keys, buckets), key_stats)


def _summarise_posting_lists(
    bucket: int, listed: np.ndarray, senders: np.ndarray
) -> Columns:
    """Reply with each key's posting count and maximum rank. The rank is zero if the sender already has the maximum."""
    keys, key_indices = np.unique(listed["key"], return_inverse=True)
    counts = np.minimum(
        arrays.weighted_bincount(key_indices, listed["count"], len(keys)), 2**32 - 1
    )
    max_ranks = _max_rank_by_key(key_indices, listed["top"], len(keys))[key_indices]
    return blocks.send(
        bucket,
        senders,
        blocks.records(
            _LIST,
            count=counts[key_indices],
            top=max_ranks * (max_ranks > listed["top"]),
        ),
    )


def _choose_lookups(
    number: int, block: Block, received: _ReceivedRecords, percent: int
) -> Columns:
    """Select the allocated lookups whose posting lists contain a higher rank. Other lists have zero cost.

    ``company`` is the mean length of a set's posting lists. Among near duplicates, it is highest for the least edited.
    """
    (probes, keys, probe_key_indices, posting_key_indices, posting_sets), key_stats = (
        _build_index_keys(block, percent),
        received[0],
    )
    max_ranks = np.maximum(
        key_stats["top"],
        _max_rank_by_key(posting_key_indices, block["rank"][posting_sets], len(keys)),
    )[probe_key_indices]
    probe_sets = probes.owners
    costs = key_stats["count"][probe_key_indices] * (
        max_ranks > block["rank"][probe_sets]
    )
    allowances = probes.allocate(costs)
    is_selected = (allowances >= 0) & (costs > 0)
    probe_sets = probe_sets[is_selected]
    mean_list_lengths = np.bincount(
        posting_sets, key_stats["count"][posting_key_indices]
    ) / np.bincount(posting_sets)
    return {
        "a": block["node"][probe_sets],
        "company": mean_list_lengths[probe_sets],
        "own_rank": block["rank"][probe_sets],
        "allowance": allowances[is_selected],
        "key": probes.keys[is_selected].view(np.int64),
        "top": max_ranks[is_selected],
        "cost": costs[is_selected],
    }


def _plan_lookups(ranked: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the keys each set must look up to find all of its matches with a higher ``rank``."""
    sets = ranked.select("node", "rank", "unique", "tokens")
    set_blocks, total_tokens = blocks.store_blocks(
        sets, _build_set_block, "tokens", similarity.block_tokens
    )
    buckets = blocks.bucket_count(total_tokens, 2 * similarity.block_tokens)
    send_keys = partial(_send_keys, percent=similarity.percent, buckets=buckets)
    partial_stats = ShuffleMessages(
        blocks.map_blocks(set_blocks.rows, send_keys, PARCEL_SCHEMA), _LISTED, buckets
    )
    key_stats = ShuffleMessages(
        blocks.by_bucket(partial_stats, _summarise_posting_lists, PARCEL_SCHEMA),
        _LIST,
        buckets,
    )
    schema = "a long, company double, own_rank long, allowance long, key long, top long, cost long"
    lookups = Interim(
        blocks.visit(
            set_blocks.rows,
            partial(_choose_lookups, percent=similarity.percent),
            schema,
            key_stats,
        )
    )
    set_blocks.discard()
    return lookups.rows


def _build_index_rows(rows: pa.RecordBatch, percent: int) -> Columns:
    block, _ = _build_set_block(rows)
    keys, posting_sets = build_postings(block, percent)
    return {"key": keys.view(np.int64)} | {
        name: block[name][posting_sets] for name in ("rank", "tile", "unique")
    }


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    target_sets: DataFrame,
    keys: list[str],
    percent: int,
) -> DataFrame:
    """Join candidates to ``target_sets`` on ``keys`` and return the pairs ``(a, b)`` that meet the threshold."""
    left = sets.select(
        F.col("node").alias("a"),
        F.col("n_shingles").alias("n_a"),
        F.col("tokens").alias("tokens_a"),
    )
    right = target_sets.select(
        *[F.col(key).alias(f"their_{key}") for key in keys],
        F.col("node").alias("b"),
        F.col("n_shingles").alias("n_b"),
        F.col("tokens").alias("tokens_b"),
    )

    def meets_threshold(overlap: Column) -> Column:
        return (100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b"))

    passes_size_filter = meets_threshold(
        F.least(F.size("tokens_a"), F.size("tokens_b"))
    )
    is_similar = F.when(
        passes_size_filter,
        meets_threshold(F.size(F.array_intersect("tokens_a", "tokens_b"))),
    )
    key_conditions = [F.col(key) == F.col(f"their_{key}") for key in keys]
    return (
        join_on(candidates, left, ["a"])
        .join(right, [*key_conditions, is_similar])
        .select("a", "b")
    )


def _find_pivot_edges(lookups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verify each set against two pivots and return the matching edges.

    One pivot ranks highest in the most of its posting lists; the other is the most representative on its long lists.
    """
    votes = lookups.groupBy("a", "top").count()
    pivots = votes.groupBy("a").agg(
        (F.max(F.struct("count", "top"))["top"] % (1 << _NODE_BITS)).alias("node")
    )
    costly_lookups = lookups.where(F.col("cost") > _CHEAP_LOOKUPS)
    representatives = costly_lookups.groupBy("key").agg(
        F.max(F.struct("company", "a")).alias("typical")
    )
    centres = (
        join_on(costly_lookups, representatives, ["key"])
        .groupBy("a")
        .agg(F.max("typical")["a"].alias("node"))
    )
    return _verify_candidates(
        pivots.union(centres.where("a != node")), sets, sets, ["node"], percent
    )


def _all_links(
    lookups: DataFrame, ranked: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every edge to a higher-ranked set. A group's postings are aggregated to one per key and ``tile``."""
    index = blocks.map_slices(
        ranked.select("rank", "tile", "unique", "tokens"),
        partial(_build_index_rows, percent=similarity.percent),
        "key long, rank long, tile long, unique long",
        "tokens",
        similarity.block_tokens,
    )
    probed_postings = join_on(
        index, Interim(lookups.select("key").distinct()).rows, ["key"], "left_semi"
    )
    tiles = probed_postings.groupBy("key", "rank", "tile").agg(
        F.min("unique").alias("unique")
    )
    candidates = join_on(lookups, tiles, ["key"]).where(
        "rank > own_rank AND unique <= allowance"
    )
    return _verify_candidates(
        candidates.select("a", "rank", "tile").distinct(),
        ranked,
        ranked,
        ["rank", "tile"],
        similarity.percent,
    )


def _encode_rank(priority: Column, node: Column) -> Column:
    return (F.shiftleft(priority.cast("long") + 1, _NODE_BITS) + node).alias("rank")


def _rank_singletons(sets: DataFrame) -> DataFrame:
    """Rank each set as a singleton group. Sets with a smaller fraction of unique shingles rank higher."""
    centrality = 254 * F.size("tokens") / F.col("n_shingles")
    return sets.select(
        "*",
        _encode_rank(centrality, F.col("node")),
        F.lit(0).cast("long").alias("tile"),
    )


def _rank_groups(sets: DataFrame, components: DataFrame, attempt: int) -> DataFrame:
    """Rank larger groups higher. Groups of similar size are ordered differently on each attempt."""
    sizes = components.groupBy("component").agg((F.count("*") + 1).alias("members"))
    labelled = join_on(sets, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    group_size = F.coalesce("members", F.lit(1))
    priority = 6 * F.floor(F.log2(group_size)) + F.pmod(
        F.xxhash64("component", F.lit(attempt)), F.lit(6)
    )
    tile = F.pmod(F.xxhash64("node"), F.ceil(group_size / _TILE_MEMBERS)).alias("tile")
    with_sizes = join_on(labelled, sizes, ["component"], "left")
    return with_sizes.select(
        *sets.columns, _encode_rank(priority, F.col("component")), tile
    )


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node``, omitting the smallest node of each component."""
    sets = sets.where("can_link").select("node", "n_shingles", "unique", "tokens")
    components = sets.select("node", F.col("node").alias("component")).limit(0)
    ranked = _rank_singletons(sets)
    n_sets = sets.count()

    def merge_components(edges: DataFrame) -> DataFrame:
        edges = Interim(edges).rows
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    lookups = _plan_lookups(ranked, similarity)
    for attempt in range(similarity.pivot_passes):
        if (
            attempt
            and (lookups.agg(F.sum("cost")).collect()[0][0] or 0)
            <= _CHEAP_LOOKUPS * n_sets
        ):
            break
        components = merge_components(
            _find_pivot_edges(lookups, sets, similarity.percent)
        )
        ranked = Interim(_rank_groups(sets, components, attempt)).rows
        lookups = _plan_lookups(ranked, similarity)
    return merge_components(_all_links(lookups, ranked, similarity))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``n_shingles``, with the ``first`` id and digest of its group."""
    sets = _build_set_table(docs, similarity)
    texts = join_on(
        sets.select("node", "digest", "n_shingles"),
        _find_connected_components(sets, similarity),
        ["node"],
        "left",
    )
    rows = join_on(
        docs.select(doc_id(), _text_digest().alias("digest")), texts, ["digest"]
    )
    rows = Interim(
        rows.select(
            "doc_id",
            "digest",
            "n_shingles",
            F.coalesce("component", "node").alias("group"),
        )
    ).rows
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    return join_on(rows, rows.groupBy("group").agg(first_doc.alias("first")), ["group"])


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of matching texts. Texts are split on
    ASCII whitespace, with A-Z lowercased, and represented as sets of 64-bit shingle hashes. Two texts match if their
    Jaccard similarity is at least ``percent``; the threshold is inclusive.

    - A text shorter than the shingle width forms a single shingle. Null texts and texts without words never match,
      even if identical. Task memory scales with the longest text.
    - Each input row produces one output row, even with a duplicate ``doc_id``. Rows with a null id match normally, but
      ``component_id`` is null only if all ids in the group are null. Empty input produces empty output.
    - Other columns are ignored.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, preserving all columns.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    canonical_docs = _assign_duplicate_groups(docs, similarity).where(
        is_first | (F.col("n_shingles") == 0)
    )
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "digest": _text_digest()}
    joined, match_col = look_up(
        docs,
        join_keys,
        Interim(canonical_docs.select(*join_keys).distinct()).rows,
        "inner",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*[F.col(match_col)[name] for name in join_keys]).orderBy(
            F.lit(0)
        )
    )
    return (
        joined.withColumn(f"{match_col}_copy", row_number)
        .where(F.col(f"{match_col}_copy") == 1)
        .drop(match_col, f"{match_col}_copy")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as ids ``a < b``, using each text's smallest ``doc_id``.

    Unlike the grouped output, the result is quadratic in the size of a near-duplicate group.

    - Texts match as in :func:`find_near_duplicate_groups`, with an inclusive threshold. Null texts and texts without
      words never match.
    - Duplicate rows count once. Two distinct texts with the same id give ``a = b``, and null ids sort last.
    - Empty input produces empty output. Other columns are ignored.
    """
    sets = _build_set_table(docs, similarity).where("can_link")
    ranked = _rank_singletons(sets)
    ids = (
        docs.groupBy(_text_digest().alias("digest"))
        .agg(F.min(doc_id()).alias("id"))
        .join(sets, "digest")
    )
    edges = _all_links(_plan_lookups(ranked, similarity), ranked, similarity)
    for side in ("a", "b"):
        edges = join_on(
            edges,
            ids.select(F.col("node").alias(side), F.col("id").alias(f"id_{side}")),
            [side],
        )
    larger_id = F.when(
        F.col("id_a").isNotNull() & F.col("id_b").isNotNull(),
        F.greatest("id_a", "id_b"),
    )
    return edges.select(F.least("id_a", "id_b").alias("a"), larger_id.alias("b"))
