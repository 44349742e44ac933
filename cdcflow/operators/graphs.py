"""Graph operators built from joins and aggregations. Iterations materialize to shared storage to truncate lineage."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.counts import total
from cdcflow.operators.joins import join_on
from cdcflow.session import materialize

_TILE_SIDE = 256
_STEPS_PER_CYCLE = 12


def _compute_prefix_limits(
    ranked: DataFrame, inverse_threshold: int | None
) -> DataFrame:
    """Compute each group's ``size`` and prefix ``limit``: the ``rank`` from which members generate no candidate pairs.

    The number of suffix members (``spared``) is below the overlap required for a match: either the highest-degree
    member alone, or less than ``1 / inverse_threshold`` of the group. Members are pre-aggregated by degree, so even
    a large group contributes only a few rows to the window.
    """
    size = F.count("*").alias("size")
    max_rank = F.max("rank").alias("busiest")
    default_limit = F.struct(
        F.col("busiest").alias("rank"), F.lit(1).cast("long").alias("spared")
    )
    if inverse_threshold is None:
        return (
            ranked.groupBy("group")
            .agg(size, max_rank)
            .select("group", "size", default_limit.alias("limit"))
        )
    group_window = Window.partitionBy("group")
    degree_counts = ranked.groupBy("group", "degree").agg(
        size, max_rank, F.min("rank").alias("rank")
    )
    degree_counts = degree_counts.withColumns(
        {
            "spared": F.sum("size").over(group_window.orderBy(F.desc("degree"))),
            "size": F.sum("size").over(group_window),
        }
    )
    min_limit = F.min(
        F.when(
            F.col("spared") * inverse_threshold < F.col("size"),
            F.struct("rank", "spared"),
        )
    )
    groups = degree_counts.groupBy("group", "size").agg(
        F.max("busiest").alias("busiest"), min_limit.alias("lowest")
    )
    return groups.select(
        "group", "size", F.coalesce("lowest", default_limit).alias("limit")
    )


def _generate_candidate_pairs(prefix_members: DataFrame) -> DataFrame:
    """Return one row per member and pair of its groups. High-degree members are tiled across tasks to avoid skew."""
    num_blocks = F.ceil(F.col("degree") / _TILE_SIDE)
    group_block = F.pmod(F.xxhash64("group"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def build_join_side(side: str, row: Column, column: Column) -> DataFrame:
        group_cols = [
            F.col("group").alias(side),
            *[F.col(name).alias(f"{name}_{side}") for name in ("size", "limit")],
        ]
        return prefix_members.select(
            "member", row.alias("row"), column.alias("column"), *group_cols
        )

    return (
        build_join_side("a", group_block, all_blocks)
        .join(
            build_join_side("b", all_blocks, group_block), ["member", "row", "column"]
        )
        .where(F.col("a") < F.col("b"))
    )


def overlapping_groups(
    memberships: DataFrame, inverse_threshold: int | None = None
) -> DataFrame:
    """Find pairs of groups ``a < b`` with at least two members in common, given distinct ``(group, member)`` rows.

    Returns ``size_a``, ``size_b`` and the exact overlap ``shared``. Such a pair must share a member other than
    each group's highest-degree member, so those are excluded from candidate generation and only checked
    afterwards (prefix filtering). A member of every group therefore costs no more than its own rows.

    With ``inverse_threshold``, only pairs with a Jaccard similarity of at least ``1 / inverse_threshold`` are returned.
    Nearly that fraction of each group is then excluded, so only the rarer members generate candidates. Pairs are pruned
    before verification if their sizes rule out a match, or if the excluded members can't bring them to the threshold.
    """

    def meets_threshold(overlap: Column) -> Column:
        return (
            F.lit(True)
            if inverse_threshold is None
            else overlap * (inverse_threshold + 1) >= F.col("size_a") + F.col("size_b")
        )

    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    ranked = join_on(memberships, degrees, ["member"]).withColumn(
        "rank", F.struct("degree", "member")
    )
    with_limits = join_on(
        ranked.where(F.col("degree") > 1),
        _compute_prefix_limits(ranked, inverse_threshold),
        ["group"],
    )
    with_limits = materialize(
        with_limits.withColumn("proposes", F.col("rank") < F.col("limit.rank")).drop(
            "rank"
        )
    )

    pair_cols = ["a", "b", "size_a", "size_b"]
    min_limit = F.least("limit_a", "limit_b")
    candidates = _generate_candidate_pairs(with_limits.where("proposes")).where(
        meets_threshold(F.least("size_a", "size_b"))
    )
    prefix_counts = (
        candidates.groupBy(*pair_cols, "limit_a", "limit_b")
        .count()
        .where(meets_threshold(F.col("count") + min_limit["spared"]))
    )

    # Shared members ranked below the lower limit are already counted, so any others are in that group's suffix.
    a_is_lower = F.col("limit_a") < F.col("limit_b")
    lower_group, other_group = (
        F.when(a_is_lower, F.col(first)).otherwise(F.col(second))
        for first, second in ("ab", "ba")
    )
    lookups = prefix_counts.withColumns({"own": lower_group, "group": other_group})
    membership_flags = memberships.withColumn("found", F.lit(1))
    if inverse_threshold is None:
        verified = join_on(
            lookups.withColumn("member", min_limit["rank"]["member"]),
            membership_flags,
            ["member", "group"],
            "left",
        )
    else:
        suffix_members = with_limits.where(~F.col("proposes")).select(
            F.col("group").alias("own"), "member"
        )
        verified = join_on(
            join_on(lookups, suffix_members, ["own"]),
            membership_flags,
            ["member", "group"],
            "left",
        )
        verified = verified.groupBy(*pair_cols, "count").agg(
            F.sum("found").alias("found")
        )
    overlap = F.col("count") + F.coalesce("found", F.lit(0))
    return verified.where((overlap >= 2) & meets_threshold(overlap)).select(
        *pair_cols, overlap.alias("shared")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_on(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_on(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("is_leaf").alias("up"), F.count("*").alias("all"))
        .where("up > 0 AND all > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to, given edges ``(a, b)``.

    The smallest node of each component is omitted. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), so even a long chain converges in few iterations and no task holds a whole component.
    """
    current_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        current_edges = materialize(_small_star(_large_star(current_edges)))
        if _is_star_forest(current_edges):
            return current_edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _propagate_residual(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add columns ``r1``, ``r2`` and so on, each the previous residual propagated one step along the edges."""
    for step in range(_STEPS_PER_CYCLE):
        passthrough_exprs = [
            f"sum(if(share IS NULL, {name}, 0)) AS {name}"
            for name in state.columns
            if name != "node"
        ]
        residual_expr = f"coalesce(sum(share * r{step}), 0) AS r{step + 1}"
        by_target = join_on(transitions, state, ["node"]).groupBy(
            F.col("target").alias("node")
        )
        state = by_target.agg(*map(F.expr, [*passthrough_exprs, residual_expr]))
    return state


def _solve_residual_weights(krylov_vectors: DataFrame) -> np.ndarray | None:
    """Return the Krylov vector weights that minimize the residual, or None if the improvement is too small.

    This least-squares problem needs only the inner products of the vectors, regardless of the graph's size.
    """
    size = _STEPS_PER_CYCLE + 1
    index_pairs = list(combinations_with_replacement(range(size), 2))
    products = krylov_vectors.selectExpr(
        *[f"sum(r{i} * r{j})" for i, j in index_pairs]
    ).collect()[0]
    gram = np.zeros((size, size))
    for (i, j), product in zip(index_pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product
    # Adding vector r_i to the scores subtracts r_i from the residual and adds r_(i+1).
    update_matrix = np.eye(size, size - 1) - np.eye(size, size - 1, -1)
    normal_matrix = update_matrix.T @ gram @ update_matrix
    scale = 1 / np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    weights = (
        scale
        * np.linalg.lstsq(
            normal_matrix * np.outer(scale, scale),
            scale * (update_matrix.T @ gram[:, 0]),
            rcond=1e-14,
        )[0]
    )
    residual_coeffs = np.eye(size)[0] - update_matrix @ weights
    return (
        weights if residual_coeffs @ gram @ residual_coeffs < gram[0, 0] / 4 else None
    )


def _weighted_sum(weights: np.ndarray) -> str:
    return " + ".join(
        f"{float(weight)!r}D * r{step}" for step, weight in enumerate(weights)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    Dangling nodes distribute their score uniformly. This is equivalent to solving ``x = 1 + damping * inflow``
    and normalizing the result to sum to 1, which avoids a global sum per step. Power iteration would take over
    a hundred joins; this runs a dozen per cycle and combines the results to minimize the residual
    (restarted GMRES). The relative error of each score is at most twice ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalized_edges = join_on(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    # A self-loop with a null share carries each node's columns to the next step, so each step reads its input once.
    transitions = materialize(
        normalized_edges.unionByName(
            nodes.select("node", F.col("node").alias("target")),
            allowMissingColumns=True,
        )
    )

    state = nodes.selectExpr("node", "0D AS x", "1D AS r0")
    is_accelerated = not nodes.isEmpty()
    residual = total_score = 1.0 if is_accelerated else 0.0
    while residual > tolerance:
        krylov_vectors = materialize(_propagate_residual(state, transitions))
        weights = _solve_residual_weights(krylov_vectors) if is_accelerated else None
        if weights is None:
            weights = np.ones(_STEPS_PER_CYCLE)
            is_accelerated = False
        residual_coeffs = np.append(1, weights) - np.append(weights, 0)
        state = krylov_vectors.selectExpr(
            "node",
            f"x + {_weighted_sum(weights)} AS x",
            f"{_weighted_sum(residual_coeffs)} AS r0",
        )
        residual, total_score = state.agg(F.max(F.abs("r0")), total("x")).collect()[0]
    return state.select("node", F.try_divide("x", F.lit(total_score)).alias("score"))
