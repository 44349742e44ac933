"""Tests for the CLI commands, run in the shared Spark session against small synthetic tables on disk."""

import json
from pathlib import Path

import pytest

from cdcflow import cli, queries
from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.plans.capture import RawZone
from cdcflow.plans.curate import CuratedTable
from cdcflow.streaming.delivery import CleanFeed
from tests.samples import (
    APRIL,
    MARCH,
    row_multiset,
    batch,
    make_batches_df,
    campaign,
    campaigns,
    expected_curated_rows,
    feed,
    items,
    plain,
    progress,
    record,
)


@pytest.fixture
def run(spark, root):
    return lambda command: cli.main(command.replace("~", root).split())


def test_feed_to_table_maintenance_and_sql_end_to_end(
    spark, root, database, run, capsys
):
    rows = [progress("u1"), progress("u2", created_at=APRIL)]
    make_batches_df(
        spark, batch(1, *[record(n, row) for n, row in enumerate([*rows, campaign()])])
    ).write.parquet(f"{root}/batches")
    feed(spark, record(9, rows[0], "REMOVE")).write.parquet(f"{root}/records")

    run(f"feed-to-table --feed ~/batches --root ~/lake --table {database}.progress")
    assert row_multiset(spark.table(f"{database}.progress")) == expected_curated_rows(
        rows, [campaign()]
    )
    run(f"purge --curated ~/lake/curated --feed ~/records --table {database}.progress")
    assert row_multiset(spark.table(f"{database}.progress")) == expected_curated_rows(
        rows[1:], [campaign()]
    )

    run("sql --curated ~/lake/curated --start 2025-04 --end 2025-05 --output ~/summary")
    assert row_multiset(
        spark.read.parquet(f"{root}/summary"), "campaign_id", "row_count"
    ) == {("101", 1): 1}
    run("export --curated ~/lake/curated --output ~/plain")
    (exported_file,) = Path(root).glob("plain/createdAt=2025-04-01T00%3A00%3A00Z/*.csv")
    assert exported_file.read_text().startswith("userID,campaignID,")
    run("runs --root ~/lake")
    assert "SUCCEEDED" in capsys.readouterr().out

    items(spark).write.parquet(f"{root}/nobody")
    campaigns(spark).write.parquet(f"{root}/nothing")
    run(
        "backfill --curated ~/lake/curated --progress ~/nobody --campaigns ~/nothing --start 2025-01 --end 2026-01"
    )
    assert CuratedTable(spark, f"{root}/lake/curated").read().isEmpty()
    run("unused --curated ~/lake/curated")
    assert (
        capsys.readouterr().out.strip().endswith("created_at=2025-03-01T00%3A00%3A00Z")
    )


def test_objects_to_table_builds_curated_table(spark, root, database, run):
    for key, item in (
        (f"user_campaign/u1_{MARCH}", progress()),
        ("campaign_info/101", campaign()),
    ):
        path = Path(root, f"zone/raw_data/{key}.json")
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(plain(item)))
    run(f"objects-to-table --objects ~/zone --root ~/lake --table {database}.progress")
    assert row_multiset(spark.table(f"{database}.progress")) == expected_curated_rows(
        [progress()], [campaign()]
    )


def test_refresh_bootstraps_from_exports_and_stream_watch_deduplicates_feed(
    spark, root, run
):
    items(spark, progress("u1")).write.parquet(f"{root}/progress")
    campaigns(spark, campaign()).write.parquet(f"{root}/campaigns")
    feed(
        spark, record(1, progress("u2")), record(1, progress("u2"), arrival_no=2)
    ).write.parquet(f"{root}/feed/first")

    run(
        "refresh --feed ~/feed --root ~/lake --progress ~/progress --campaigns ~/campaigns --until 2025-08-01"
    )
    assert row_multiset(
        CuratedTable(spark, f"{root}/lake/curated").read(), "user_id"
    ) == {("u1",): 1, ("u2",): 1}
    run(
        "stream-watch --job redeliveries --feed ~/feed --output ~/clean --checkpoint ~/checkpoint"
    )
    assert CleanFeed(spark, f"{root}/clean").read().count() == 1


def test_capture_with_on_error_fail_raises_on_bad_record(spark, root, run):
    make_batches_df(
        spark, batch(1, record(1, progress()), record(2, progress(total=None)))
    ).write.parquet(f"{root}/batches")
    with pytest.raises(Exception, match="Bad change record"):
        run("capture --feed ~/batches --raw-zone ~/zone --on-error fail")
    assert RawZone(spark, f"{root}/zone").objects(PROGRESS_SPEC).isEmpty()
    run("capture --feed ~/batches --raw-zone ~/zone")
    assert RawZone(spark, f"{root}/zone").objects(PROGRESS_SPEC).count() == 1


def test_captured_raw_zone_supports_registration_lookup_and_erasure(
    spark, root, database, run, capsys
):
    make_batches_df(
        spark, batch(1, record(1, progress("u1")), record(2, progress("u2")))
    ).write.parquet(f"{root}/feed/first")
    items(spark, progress("u1")).write.parquet(f"{root}/users")
    run(f"capture --feed ~/feed --raw-zone ~/zone --database {database} --buckets 2")
    run("lookup --raw-zone ~/zone --users ~/users --output ~/found")
    assert row_multiset(spark.read.parquet(f"{root}/found"), "user_id") == {("u1",): 1}
    run(
        f"erase --users ~/users --requests ~/requests --raw-zone ~/zone --database {database}"
    )
    assert "/zone/user_campaign/data/load=" in capsys.readouterr().out
    make_batches_df(spark, batch(2, record(3, progress("u1")))).write.parquet(
        f"{root}/feed/second"
    )
    run(f"capture --feed ~/feed --raw-zone ~/zone --database {database}")
    assert row_multiset(spark.table(f"{database}.user_campaign"), "userID") == {
        ("u2",): 1
    }


def test_stream_to_catalog_populates_tables_and_resync_updates_faithful_table(
    spark, root, database, run
):
    feed(spark, record(1, progress("u1")), record(2, campaign())).write.parquet(
        f"{root}/feed/first"
    )
    table_args = f"--table {database}.t --progress-table {database}.p --campaign-table {database}.c"
    run(f"stream-to-catalog --feed ~/feed --root ~/lake {table_args}")
    assert [spark.table(f"{database}.{name}").count() for name in "tpc"] == [1, 1, 1]

    items(spark, progress("u2")).write.parquet(f"{root}/export")
    run("refresh --feed ~/feed --root ~/exact --rules faithful")
    run(
        f"resync --root ~/exact --progress ~/export --as-of 5 --table {database}.exact --output ~/actions"
    )
    assert row_multiset(spark.read.parquet(f"{root}/actions"), "action") == {
        ("added",): 1,
        ("removed",): 1,
    }
    assert row_multiset(spark.table(f"{database}.exact"), "user_id") == {("u2",): 1}


def test_every_query_is_listed_with_a_description(run, capsys):
    with pytest.raises(SystemExit):
        run("--list-queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.get_queries_by_name().keys() and all(
        descriptions.values()
    )


def test_invalid_arguments_raise_errors(run):
    with pytest.raises(SystemExit):
        run("backfill --curated ~/none")
    with pytest.raises(FileNotFoundError):
        run("export --curated ~/none --output ~/plain")
    with pytest.raises(ValueError, match="task_progress_etl"):
        run("query --name unknown --data-dir ~")
