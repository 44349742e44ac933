"""Tests for joins that hash-partition on a subset of their join keys."""

import re
from itertools import product

import pytest

from cdcflow.operators.joins import composite_key_join
from cdcflow.plans.curate import task_rows
from cdcflow.session import session_settings
from tests.samples import (
    row_multiset,
    campaign,
    campaigns,
    make_df,
    items,
    progress,
    task,
)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "full"])
def test_partitioning_on_join_key_subset_preserves_results(spark, how, match_nulls):
    left_df = make_df(
        spark,
        "a string, b string",
        list(product(["x", "y", None], ["t", "T", "t ", "", None])),
    )
    right_df = make_df(
        spark,
        "c string, d string",
        list(product(["x", "x", None], ["t", "u", "", None])),
    )
    join_args = left_df, right_df, ["a", "b"], ["c", "d"], how, match_nulls
    assert row_multiset(composite_key_join(*join_args, hashed_keys=1)) == row_multiset(
        composite_key_join(*join_args)
    )


def test_task_rows_excludes_task_id_from_shuffle_keys(spark, capsys):
    progress_df = items(spark, progress(tasks=[task("t1"), task("t2"), task("t3")]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tasks_df = task_rows(progress_df, campaigns(spark, campaign()))
        tasks_df.explain()
        shuffles = re.findall(r"Exchange hashpartitioning.*", capsys.readouterr().out)
        assert len(shuffles) == 2 and not any(
            "task_id" in shuffle for shuffle in shuffles
        )
        assert row_multiset(tasks_df, "task_id") == {("t1",): 1, ("t2",): 1}
