"""Check that each query with reference DuckDB SQL matches it exactly on the sample tables plus edge-case rows."""

import importlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cdcflow import queries
from cdcflow.queries import feed_sql
from tests.odd_tables import EDGE_CASE_ROWS

QUERIES = queries.get_queries_by_name()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)]),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield the selected queries' futures by name. They run concurrently because small inputs leave most cores idle."""

    def run_query(name):
        # Use a time zone far from UTC to verify that results do not depend on the session time zone.
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        session._jvm.SparkSession.setActiveSession(session._jsparkSession)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (case.callspec.params["name"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


def comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(tuple(map(comparable, row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert expected_rows, "the comparison is empty"
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(name, results, duck):
    assert_same_rows(
        results[name].result(), duck.sql(STATEMENTS[name]).to_arrow_table()
    )


def test_quarantine_lists_every_fault(spark, data_dir, duck):
    quarantined = QUERIES["quarantine_bad_changes"](spark, data_dir).toArrow()
    assert_same_rows(
        quarantined.drop_columns("attribute_path"),
        duck.sql(feed_sql.QUARANTINE_REASONS).to_arrow_table(),
    )
    assert all(
        (row["fault"] == "bad_attribute") == bool(row["attribute_path"])
        for row in quarantined.to_pylist()
    )
