"""Test data builders and result comparison helpers. All users, campaigns and strings are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cdcflow.campaigns import CAMPAIGN_SPEC, CURATED_COLUMNS, PROGRESS_SPEC
from cdcflow.session import session_settings
from cdcflow.sources.feed import BATCH_SCHEMA, RECORD_SCHEMA
from cdcflow.sources.raw_objects import OBJECT_SCHEMA
from cdcflow.specs import Records

START = datetime(2025, 7, 1, tzinfo=timezone.utc)
MARCH, APRIL, MAY = (f"2025-0{month}-01T00:00:00Z" for month in (3, 4, 5))

# Synthetic strings that exercise quoting, escaping, encoding and length edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    'a, "quoted" b',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "two\nlines",
    "two\r\nlines",
    "return\ronly",
    "\n",
    "tab\there",
    "# hash",
    "007",
    "ünï 漢字 🙂",
    "long " * 20_000,
]


def task(
    task_id="t1",
    state="VALIDATED",
    reward=10,
    validated_at="2025-03-02T10:00:00Z",
    reason="",
):
    return {
        "task_id": task_id,
        "user_campaign_task_progress_state": state,
        "validated_at": validated_at,
        "validation_failure_reason": reason,
        "reward_earned": reward,
    }


def progress(
    user="u1",
    campaign="101",
    tasks=(task(),),
    created_at=MARCH,
    state="INPROGRESS",
    total=10,
):
    return {
        "user_id": user,
        "campaign_id": campaign,
        "user_campaign_progress_state": state,
        "created_at": created_at,
        "updated_at": "2025-06-19T00:00:00Z",
        "total_task_rewards_earned": total,
        "progress_details": None if tasks is None else list(tasks),
    }


def offer(task_id="t1", reward=10, deadline="2025-07-05T23:59:59Z"):
    return {"task_id": task_id, "reward_amount": reward, "task_deadline": deadline}


def campaign(campaign_id="101", offers=(offer("t1"), offer("t2")), title="Spring"):
    return {
        "campaign_id": campaign_id,
        "title": title,
        "reward_claim_deadline": "2025-12-31T23:59:59Z",
        "ends_at_timestamp": "2025-09-30T23:59:59Z",
        "created_at": "2025-02-01T00:00:00Z",
        "updated_at": "2025-02-05T00:00:00Z",
        "campaign_tasks": None if offers is None else list(offers),
    }


def get_table_spec(item):
    return PROGRESS_SPEC if "user_id" in item else CAMPAIGN_SPEC


def plain(item, fields=None):
    """Return the item keyed by JSON attribute names instead of column names."""
    attributes = {}
    for field in fields or get_table_spec(item).fields:
        value = item[field.column]
        if isinstance(field, Records) and value is not None:
            value = [element and plain(element, field.fields) for element in value]
        attributes[field.attribute] = value
    return attributes


def to_attribute_value(value):
    if value is None:
        return {"NULL": True}
    if isinstance(value, dict):
        return {"M": {name: to_attribute_value(inner) for name, inner in value.items()}}
    if isinstance(value, list):
        return {"L": [to_attribute_value(inner) for inner in value]}
    return {"S": value} if isinstance(value, str) else {"N": str(value)}


def image(item):
    return to_attribute_value(plain(item))["M"]


def source(table):
    return f"arn:test:kv:local:0:table/{table}/stream/2025-01-01T00:00:00.000"


def record(seq, item, event="MODIFY", at=timedelta(0), **overrides):
    """Build a change record with event time ``START + at``, received one second later."""
    return {
        "arrival_no": seq,
        "received_at": START + at + timedelta(seconds=1),
        "seq": seq,
        "changed_at": START + at,
        "event_name": event,
        "source_arn": source(get_table_spec(item).source_name),
        "user_id": item.get("user_id"),
        "campaign_id": item["campaign_id"],
        "new_image": None if event == "REMOVE" else json.dumps(image(item)),
    } | overrides


def batch(batch_id, *records):
    def build_envelope(row):
        keys = {
            key.attribute: {"S": row[key.column]}
            for key in PROGRESS_SPEC.key_fields
            if row[key.column]
        }
        content = {"Keys": keys} | (
            {"NewImage": json.loads(row["new_image"])} if row["new_image"] else {}
        )
        return {
            "eventName": row["event_name"],
            "eventSourceARN": row["source_arn"],
            "seq": row["seq"],
            "dynamodb": content,
        }

    return raw_batch(
        batch_id, json.dumps({"Records": [build_envelope(row) for row in records]})
    )


def raw_batch(batch_id, payload):
    return {"batch_id": batch_id, "received_at": START, "payload": payload}


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def items(spark, *rows):
    return make_df(spark, PROGRESS_SPEC.schema, rows)


def campaigns(spark, *rows):
    return make_df(spark, CAMPAIGN_SPEC.schema, rows)


def feed(spark, *rows):
    return make_df(spark, RECORD_SCHEMA, rows)


def make_batches_df(spark, *rows):
    return make_df(spark, BATCH_SCHEMA, rows)


def objects(spark, *rows):
    """Create a raw objects DataFrame from (key relative to ``raw_data``, days since ``START``, body) tuples."""
    return make_df(
        spark,
        OBJECT_SCHEMA,
        [(f"raw_data/{key}", START + timedelta(day), body) for key, day, body in rows],
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def row_multiset(df, *columns):
    """Count the occurrences of each row as a tuple of ``columns`` (all columns by default)."""
    return Counter(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def expected_curated_rows(progress_items, campaign_items):
    """Compute the expected stored curated rows with a nested-loop join of task progress to task definitions."""
    rows = Counter()
    for item in progress_items:
        for task_progress in filter(None, item["progress_details"] or []):
            for campaign_item in campaign_items:
                for task_definition in filter(
                    None, campaign_item["campaign_tasks"] or []
                ):
                    join_key = (item["campaign_id"], task_progress["task_id"])
                    if None not in join_key and join_key == (
                        campaign_item["campaign_id"],
                        task_definition["task_id"],
                    ):
                        row = (
                            item
                            | task_progress
                            | task_definition
                            | {"created_at": item["created_at"] or None}
                        )
                        rows[tuple(row[column] for column in CURATED_COLUMNS)] += 1
    return rows


def get_executed_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_untruncated_plan(df):
    """Return the plan from :func:`get_executed_plan` without truncating filter or file lists."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return get_executed_plan(df)


@contextmanager
def unreadable(files):
    """Temporarily corrupt ``files`` so that any job reading one fails or drops its rows."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def list_data_files(root):
    return {file for file in Path(root).rglob("part-*") if file.is_file()}
