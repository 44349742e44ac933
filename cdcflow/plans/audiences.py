"""Campaign audience analysis: overlap, clusters, transitions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.campaigns import ITEM_KEY_COLUMNS
from cdcflow.functions.counts import zero_if_null, total
from cdcflow.functions.times import SECONDS_PER_DAY, parse_utc_timestamp
from cdcflow.operators.graphs import connected_components, overlapping_groups, page_rank
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import top_per_key
from cdcflow.operators.ordered import composite_range_partition_id, with_window_columns
from cdcflow.session import materialize

# Half-life of a campaign join's weight in the recommendation model.
_HALF_LIFE_DAYS = 7
# Minimum share of a campaign's transitions (in either direction) for another campaign to count as related.
MIN_LINK_SHARE = 0.02
# Weight of related-campaign affinity relative to the trend score.
_LINK_WEIGHT = 0.5
# Weights are summed as fixed-point integers so that scores don't depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_RANKS_PER_ROW = 4_096


def _memberships(progress: DataFrame) -> DataFrame:
    return progress.select(
        F.col("campaign_id").alias("group"), F.col("user_id").alias("member")
    )


def audience_overlap(progress: DataFrame) -> DataFrame:
    """Return campaign pairs with at least two users in common. Expects one row per user and campaign."""
    pairs = overlapping_groups(_memberships(progress))
    overlaps = pairs.toDF(
        "campaign_a", "campaign_b", "users_a", "users_b", "shared_users"
    )
    return overlaps.withColumn(
        "jaccard", F.expr("shared_users / (users_a + users_b - shared_users)")
    )


def audience_clusters(progress: DataFrame, overlap_denominator: int = 10) -> DataFrame:
    """Cluster campaigns by linking pairs that share at least ``1 / overlap_denominator`` of their users."""
    edges = materialize(
        overlapping_groups(_memberships(progress), overlap_denominator).select("a", "b")
    )
    node_rows = (
        progress.select("campaign_id")
        .unionByName(
            edges.select(
                F.explode(F.array("a", "b")).alias("campaign_id"),
                F.lit(1).alias("link"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            connected_components(edges).toDF("campaign_id", "component"),
            allowMissingColumns=True,
        )
    )
    members = materialize(
        node_rows.groupBy("campaign_id").agg(
            F.coalesce(F.min("component"), "campaign_id").alias("cluster_id"),
            total("link").alias("link_count"),
        )
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return join_on(members, sizes, ["cluster_id"]).select(
        "campaign_id", "cluster_id", "cluster_size", "link_count"
    )


def _get_join_times(progress: DataFrame) -> DataFrame:
    return progress.select(
        *ITEM_KEY_COLUMNS, parse_utc_timestamp("created_at").alias("joined_at")
    ).where(F.col("joined_at").isNotNull())


def campaign_transitions(progress: DataFrame) -> DataFrame:
    """Count users who joined ``target`` directly after ``source``. A null source marks a user's first campaign."""
    joins = _get_join_times(progress)
    order = ["joined_at", "campaign_id"]
    range_id = composite_range_partition_id(joins, order)
    transitions = with_window_columns(
        joins, ["user_id"], order, range_id, previous={"source": "campaign_id"}
    )
    return transitions.groupBy("source", F.col("campaign_id").alias("target")).agg(
        F.count("*").alias("weight")
    )


def campaign_page_rank(progress: DataFrame) -> DataFrame:
    """Score campaigns by PageRank over the weighted graph of user transitions."""
    edges = materialize(campaign_transitions(progress))
    weight = F.when(F.col("source").isNotNull(), F.col("weight"))
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node"),
        weight.alias("weight"),
    )
    nodes = materialize(
        endpoints.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            total(F.col("weight") * F.col("is_target")).alias("moves_in"),
            total(F.col("weight") * (1 - F.col("is_target"))).alias("moves_out"),
        )
    )
    scores = page_rank(nodes, edges.where(F.col("source").isNotNull()))
    return nodes.join(scores, "node").withColumnRenamed("node", "campaign_id")


def _compute_trend_scores(progress: DataFrame) -> DataFrame:
    """Compute each campaign's ``trend`` (share of time-decayed joins) and ``freshness`` (recency of its joins)."""
    join_ts = F.unix_seconds(parse_utc_timestamp("created_at"))
    # Use a high quantile as the reference date so that a future-dated outlier can't make every join look old.
    as_of = (
        progress.agg(
            F.percentile(join_ts - F.pmod(join_ts, F.lit(SECONDS_PER_DAY)), 0.99)
        ).collect()[0][0]
        or 0
    )
    recency = F.floor(
        F.pow(
            0.5,
            F.greatest(F.lit(as_of) - join_ts, F.lit(0))
            / (SECONDS_PER_DAY * _HALF_LIFE_DAYS),
        )
        * _FIXED_POINT_SCALE
    )
    weights = materialize(
        progress.groupBy("campaign_id").agg(
            (total(F.when(join_ts.isNotNull(), recency)) + 1).alias("recent"),
            F.count("*").alias("joins"),
        )
    )
    total_weight = weights.agg(F.sum("recent")).collect()[0][0] or 1
    return weights.select(
        "campaign_id",
        (F.col("recent") / total_weight).alias("trend"),
        F.sqrt(F.col("recent") / F.col("joins") / _FIXED_POINT_SCALE).alias(
            "freshness"
        ),
    )


def _find_related_campaigns(
    progress: DataFrame, trends: DataFrame, min_link_share: float
) -> DataFrame:
    """Find campaigns often joined directly before or after each ``campaign_id``, with their affinity in ``pull``."""
    transitions = campaign_transitions(progress).where(F.col("source").isNotNull())
    bidirectional_edges = F.array(
        *[
            F.struct(F.col(a).alias("origin"), F.col(b).alias("campaign_id"))
            for a, b in (("source", "target"), ("target", "source"))
        ]
    )
    edges = materialize(
        transitions.select(F.inline(bidirectional_edges), "weight")
        .groupBy("origin", "campaign_id")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = edges.groupBy("origin").agg(F.sum("weight").alias("all"))
    frequent_edges = join_on(edges, totals, ["origin"]).where(
        F.col("weight") >= F.col("all") * min_link_share
    )
    affinity = F.floor(
        F.col("weight")
        / (F.col("all") + 10)
        * F.col("freshness")
        * _LINK_WEIGHT
        * _FIXED_POINT_SCALE
    )
    return join_on(frequent_edges, trends, ["campaign_id"]).select(
        F.col("origin").alias("campaign_id"),
        F.col("campaign_id").alias("candidate"),
        affinity.alias("pull"),
        "trend",
    )


def _top_trending(progress: DataFrame, trends: DataFrame, n: int) -> DataFrame:
    """Return enough top trending campaigns per user to leave ``n`` after excluding those already joined."""
    rank_input = trends.withColumns({"minus_trend": -F.col("trend"), "one": F.lit(1)})
    order = ["minus_trend", "campaign_id"]
    ranked = with_window_columns(
        rank_input,
        [],
        order,
        composite_range_partition_id(rank_input, order),
        sums={"rank": "one"},
    )
    candidate_counts = progress.groupBy("user_id").agg(
        (F.count("*") + n).alias("needed")
    )
    chunk_starts = candidate_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "needed", F.lit(_RANKS_PER_ROW)))
    ).hint("rebalance")
    user_ranks = chunk_starts.select(
        "user_id",
        F.explode(
            F.sequence("start", F.least("needed", F.col("start") + _RANKS_PER_ROW - 1))
        ).alias("rank"),
    )
    return join_on(user_ranks, ranked, ["rank"]).select(
        "user_id", F.col("campaign_id").alias("candidate"), "trend"
    )


def recommend_campaigns(
    progress: DataFrame, n: int = 5, min_link_share: float = MIN_LINK_SHARE
) -> DataFrame:
    """Recommend the ``n`` campaigns each user is most likely to join next, excluding those already joined.

    A campaign's score is its share of all recent joins plus its affinity to each of the user's campaigns
    that is often joined directly before or after it. Only related and top trending campaigns can score
    highest, which avoids a cross join of users and campaigns.
    """
    trends = _compute_trend_scores(progress)
    joined = progress.select(*ITEM_KEY_COLUMNS)
    candidates = (
        join_on(
            joined,
            _find_related_campaigns(progress, trends, min_link_share),
            ["campaign_id"],
        )
        .drop("campaign_id")
        .unionByName(_top_trending(progress, trends, n), allowMissingColumns=True)
        .unionByName(
            joined.toDF("user_id", "candidate").withColumn("joined", F.lit(True)),
            allowMissingColumns=True,
        )
    )
    scored = (
        candidates.groupBy("user_id", F.col("candidate").alias("campaign_id"))
        .agg(
            (F.max("trend") + zero_if_null(F.sum("pull")) / _FIXED_POINT_SCALE).alias(
                "score"
            ),
            F.count("joined").alias("joined"),
        )
        .where(F.col("joined") == 0)
    )
    return top_per_key(
        scored, ["user_id"], [F.desc("score"), "campaign_id"], n, "place"
    ).select("user_id", "place", "campaign_id", "score")


def with_later_joins(recommendations: DataFrame, later_export: DataFrame) -> DataFrame:
    """Add a ``joined_later`` flag indicating whether the user joined the recommended campaign in a later export."""
    flagged = recommendations.join(
        later_export.select(*ITEM_KEY_COLUMNS, F.lit(True).alias("joined_later")),
        ITEM_KEY_COLUMNS,
        "left",
    )
    return flagged.select(
        *recommendations.columns,
        F.col("joined_later").isNotNull().alias("joined_later"),
    )
