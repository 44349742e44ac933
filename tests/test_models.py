"""Tests for models, which are evaluated on held-out data and must handle very small and edge-case inputs."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from cdcflow.plans import audiences, models
from cdcflow.sources.datasets import load
from tests.samples import (
    MARCH,
    campaign,
    campaigns,
    collect_dicts,
    feed,
    items,
    progress,
    record,
    task,
)

JUNE = "2025-06-02T00:00:00Z"


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(predictions_df):
    pdf = predictions_df.toArrow().to_pandas()
    assert len(pdf) >= 2_000 and pdf["probability"].between(0, 1).all()
    ranks = pdf["probability"].rank()[pdf["label"] == 1]
    positives = pdf["label"].sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def assert_valid_recommendations(recommendations, enrollments):
    """Assert that each user gets five campaigns they haven't joined (or all that remain), by descending score."""
    all_campaigns = {campaign_id for _, campaign_id in enrollments}
    campaigns_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, campaign_id in enrollments:
        campaigns_by_user[user].add(campaign_id)
    for row in sorted(recommendations, key=lambda row: row["place"]):
        recs_by_user[row["user_id"]].append(row)
    for user, enrolled in campaigns_by_user.items():
        recommended = {row["campaign_id"] for row in recs_by_user[user]}
        scores = [row["score"] for row in recs_by_user[user]]
        assert recommended <= all_campaigns and not recommended & enrolled
        assert [row["place"] for row in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == min(
            5, len(all_campaigns) - len(enrolled)
        ) and scores == sorted(scores, reverse=True)
    return campaigns_by_user


def test_recommends_all_remaining_campaigns_when_fewer_than_five(spark):
    enrollments = (
        [("all", f"c{n}") for n in range(8)]
        + [("most", f"c{n}") for n in range(6)]
        + [("one", "c0"), ("", "c7")]
    )
    rows = [
        progress(user, campaign_id, created_at=MARCH if n % 3 else None)
        for n, (user, campaign_id) in enumerate(enrollments)
    ]
    assert_valid_recommendations(
        collect_dicts(audiences.recommend_campaigns(items(spark, *rows))), enrollments
    )


def test_user_segments_handles_few_users(spark):
    rows = [
        progress("a", tasks=None),
        progress("b", tasks=[]),
        progress("c", "1", [None, task(state="FAILED")], state="CLAIMED"),
    ]
    actual = {
        row.pop("user_id"): tuple(row.values())
        for row in collect_dicts(
            models.user_segments(items(spark, *rows, progress("c", "2", [])))
        )
    }
    assert actual == {
        "a": (1, 0.0, 0.0, 0),
        "b": (1, 0.0, 0.0, 0),
        "c": (2, 0.5, 0.5, 1),
    }


def test_synthetic_abusers_are_flagged_with_expected_main_signal(spark):
    normal_records = [
        record(n, progress(f"u{n % 150}"), at=timedelta(hours=n)) for n in range(200)
    ]
    bot_records = [
        record(1_000 + n, progress("bot"), at=timedelta(seconds=n)) for n in range(80)
    ]
    delete_record = record(2_000, progress("reformed"), "REMOVE")
    export_rows = [
        progress("greedy", tasks=[task(reward=900)], total=900),
        progress("liar", total=5_000),
        progress("reformed", total=5_000),
    ]
    signals_df = models.abuse_signals(
        feed(spark, *normal_records, *bot_records, delete_record),
        items(spark, *export_rows),
        campaigns(spark, campaign()),
    )
    flagged_rows = collect_dicts(
        models.abuse_scores(signals_df)
        .where("flagged")
        .select("user_id", "main_signal", *models.ABUSE_SIGNALS)
    )
    assert {row.pop("user_id"): tuple(row.values()) for row in flagged_rows} == {
        "bot": ("peak_hour_writes", 80, 80, 0, 0),
        "greedy": ("excess_reward", 0, 0, 890, 0),
        "liar": ("unexplained_reward", 0, 0, 0, 4_990),
    }
