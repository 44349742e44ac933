"""User models: completion prediction, task failure prediction, segmentation and abuse scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    COMPLETED_STATES,
    FAILED,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
    TASK_STATE_COLUMN,
    VALIDATED,
)
from cdcflow.functions.counts import count_where, array_sum, zero_if_null, total
from cdcflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_utc_timestamp,
    periods_since_epoch,
    seconds_between,
)
from cdcflow.operators.changes import decode_changes
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import keyed_upsert
from cdcflow.operators.learning import assign_clusters, predict_labels, standardize
from cdcflow.operators.reshape import list_rows
from cdcflow.plans.audits import excess_reward
from cdcflow.plans.curate import distinct_offers
from cdcflow.session import materialize

ABUSE_SIGNALS = (
    "write_count",
    "peak_hour_writes",
    "excess_reward",
    "unexplained_reward",
)


def _is_completed() -> Column:
    return F.coalesce(F.col(ITEM_STATE_COLUMN).isin(*COMPLETED_STATES), F.lit(False))


def predict_completion(
    progress: DataFrame, campaigns: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the completion probability of campaign enrollments at or after ``cutoff``, training on earlier ones.

    Features are the campaign's task count and remaining time, and the historical user and campaign completion rates.
    """
    joined_at = parse_utc_timestamp("created_at")
    campaign_features = campaigns.select(
        "campaign_id",
        F.array_size("campaign_tasks").alias("tasks"),
        parse_utc_timestamp("ends_at_timestamp").alias("ends_at"),
    )
    days_left = seconds_between(joined_at, "ends_at") / SECONDS_PER_DAY
    examples = join_on(
        progress.where(joined_at.isNotNull()),
        campaign_features,
        ["campaign_id"],
        "left",
    ).select(
        *ITEM_KEY_COLUMNS,
        _is_completed().cast("int").alias("label"),
        (joined_at < F.lit(cutoff)).alias("is_training"),
        F.log1p(zero_if_null("tasks")).alias("length"),
        (zero_if_null("tasks") == 0).cast("int").alias("is_undefined"),
        F.log1p(F.greatest(F.least(days_left, F.lit(30)), F.lit(0))).alias("time_left"),
    )
    rate_features = {
        "user_rate": (["user_id"], 4.0),
        "campaign_rate": (["campaign_id"], 15.0),
    }
    return predict_labels(
        examples,
        ITEM_KEY_COLUMNS,
        ["length", "is_undefined", "time_left"],
        rate_features,
    ).select(*ITEM_KEY_COLUMNS, "label", "probability")


def predict_failure(
    progress: DataFrame, campaigns: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the failure probability of task attempts checked at or after ``cutoff``, training on earlier ones.

    Features are the offered reward, the attempt's list position, and historical user, task and campaign failure rates.
    """
    attempts = list_rows(
        progress.select(*ITEM_KEY_COLUMNS, "progress_details"),
        "progress_details",
        position="pos",
        fields=["task_id", TASK_STATE_COLUMN, "validated_at"],
    )
    checked_at = parse_utc_timestamp("validated_at")
    labeled_attempts = attempts.where(
        F.col(TASK_STATE_COLUMN).isin(VALIDATED, FAILED) & checked_at.isNotNull()
    )
    examples = join_on(
        labeled_attempts, distinct_offers(campaigns), ["campaign_id", "task_id"], "left"
    ).select(
        *ITEM_KEY_COLUMNS,
        "pos",
        "task_id",
        (F.col(TASK_STATE_COLUMN) == FAILED).cast("int").alias("label"),
        (checked_at < F.lit(cutoff)).alias("is_training"),
        F.log1p(F.greatest("reward_amount", F.lit(0))).alias("offer"),
        F.log1p("pos").alias("depth"),
    )
    rate_features = {
        "task_rate": (["task_id"], 20.0),
        "user_rate": (["user_id"], 12.0),
        "campaign_rate": (["campaign_id"], 60.0),
    }
    predictions = predict_labels(
        examples, [*ITEM_KEY_COLUMNS, "pos"], ["offer", "depth"], rate_features
    )
    return predictions.select(
        *ITEM_KEY_COLUMNS, "pos", "task_id", "label", "probability"
    )


def user_segments(progress: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users by number of campaigns joined, completion rate and task failure rate."""
    states = F.col("progress_details")[TASK_STATE_COLUMN]
    failure_count = F.sum(count_where(states, lambda state: state == FAILED))
    user_stats = materialize(
        progress.groupBy("user_id").agg(
            F.count("*").alias("item_count"),
            (F.count_if(_is_completed()) / F.count("*")).alias("completion_share"),
            zero_if_null(
                F.try_divide(failure_count, F.sum(F.array_size(states)))
            ).alias("failure_share"),
        )
    )
    features = standardize(
        user_stats,
        {
            "joins": F.log("item_count"),
            "completes": F.col("completion_share"),
            "fails": F.col("failure_share"),
        },
    )
    return user_stats.withColumn(
        "segment",
        assign_clusters(user_stats, F.array(*features.values()), num_segments),
    )


def abuse_signals(
    records: DataFrame, export: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the ``ABUSE_SIGNALS`` metrics for each user.

    Activity signals are the total and peak-hour write counts. Reward signals cover the user's live items:
    the amount validated tasks earned above the offer, and the amount by which reported totals exceed task rewards.
    """
    tasks = F.col("progress_details")
    columns = [
        *ITEM_KEY_COLUMNS,
        ITEM_TOTAL_COLUMN,
        F.arrays_zip(
            *[
                tasks[name].alias(name)
                for name in ("task_id", TASK_STATE_COLUMN, "reward_earned")
            ]
        ).alias("tasks"),
    ]
    changes = materialize(
        decode_changes(records, PROGRESS_SPEC).select(
            *columns, "seq", "changed_at", "deleted"
        )
    )
    hourly_writes = (
        changes.where(~F.col("deleted"))
        .groupBy("user_id", periods_since_epoch("changed_at", SECONDS_PER_HOUR))
        .count()
    )

    live_items = keyed_upsert(
        export.select(*columns), changes, ITEM_KEY_COLUMNS, ["seq"]
    ).where(~F.col("deleted").eqNullSafe(True))
    unexplained_reward = F.greatest(
        F.col(ITEM_TOTAL_COLUMN) - array_sum(F.col("tasks.reward_earned")), F.lit(0)
    )
    attempts = list_rows(
        live_items.withColumn("claimed", unexplained_reward),
        "tasks",
        outer=True,
        position="pos",
    )
    rewards = join_on(
        attempts, distinct_offers(campaigns), ["campaign_id", "task_id"], "left"
    ).select(
        "user_id",
        F.when(F.col(TASK_STATE_COLUMN) == VALIDATED, excess_reward()).alias("excess"),
        F.when(zero_if_null("pos") == 0, F.col("claimed")).alias("claimed"),
    )
    return (
        hourly_writes.select("user_id", "count")
        .unionByName(rewards, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            total("count").alias("write_count"),
            zero_if_null(F.max("count")).alias("peak_hour_writes"),
            total("excess").alias("excess_reward"),
            total("claimed").alias("unexplained_reward"),
        )
    )


def abuse_scores(signals: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute an anomaly score for each user and flag scores at or above ``threshold``.

    Each signal is log-transformed and converted to a z-score, with negative values clipped to zero. The score is
    the Euclidean norm of these z-scores, and ``main_signal`` names the largest.
    """
    signals = materialize(signals)
    clipped_z_scores = {
        name: F.greatest(z, F.lit(0.0))
        for name, z in standardize(
            signals, {name: F.log1p(name) for name in ABUSE_SIGNALS}
        ).items()
    }
    score = F.round(F.sqrt(sum(z * z for z in clipped_z_scores.values())), 6)
    main_signal = F.greatest(
        *[
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for name, z in clipped_z_scores.items()
        ]
    )["name"]
    return signals.withColumn("score", score).withColumns(
        {
            "main_signal": F.when(F.col("score") > 0, main_signal),
            "flagged": F.col("score") >= threshold,
        }
    )
