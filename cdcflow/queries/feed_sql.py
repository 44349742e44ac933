"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.feed`."""

from cdcflow.queries.common_sql import (
    CAMPAIGN_COLUMNS,
    PROGRESS_COLUMNS,
    CAMPAIGN_TASK_COLUMNS,
    PROGRESS_OBJECT_KEY,
    RECORDS_CTE,
    TASK_PROGRESS_COLUMNS,
    WITH_BATCH_FEED,
    WITH_FEED,
    json_object,
    latest,
    explode_list,
    select_raw_zone_objects,
)

CHANGE_FEED_SCAN = f"""{WITH_BATCH_FEED}
SELECT batch_id, record_pos, event_name, source_arn, source_table, seq, user_id, campaign_id,
       new_image IS NOT NULL AS has_image
FROM records"""

CAPTURE_RAW_ZONE = (
    f"{WITH_BATCH_FEED}\n{select_raw_zone_objects('batch_id, record_pos')}"
)

# Replaying the failed batches leaves the raw zone in the same state as a non-strict capture.
REPLAY_STOPPED_BATCHES = CAPTURE_RAW_ZONE

_ROUTE = """CASE WHEN event_name IS NULL OR event_name NOT IN ('INSERT', 'MODIFY') THEN 'skipped_event'
     WHEN source_table IS NULL THEN 'bad_source'
     WHEN source_table NOT IN ('user_Campaign', 'campaignInfo') THEN 'other_table'
     WHEN arrival_no NOT IN (FROM written) THEN 'bad_image'
     WHEN source_table = 'user_Campaign' THEN 'progress' ELSE 'campaign' END"""

STRICT_CAPTURE_REPORT = f"""{WITH_BATCH_FEED},
routed AS (SELECT batch_id, record_pos, {_ROUTE} AS route FROM records),
stops AS (SELECT batch_id, min(record_pos) AS failed_pos FROM routed WHERE route LIKE 'bad%' GROUP BY batch_id),
reached AS (
    SELECT batch_id, count(*) FILTER (route IN ('progress', 'campaign')) AS kept,
           count(*) FILTER (route NOT IN ('progress', 'campaign')) AS passed
    FROM routed LEFT JOIN stops USING (batch_id) WHERE failed_pos IS NULL OR record_pos < failed_pos GROUP BY batch_id)
SELECT batch_id, CASE WHEN elements IS NULL THEN 'unreadable' WHEN failed_pos IS NULL THEN 'ok' ELSE 'failed' END
       AS status,
       len(elements)::INTEGER AS record_count, failed_pos,
       CASE WHEN elements IS NOT NULL THEN coalesce(kept, 0)::INTEGER END AS written_count,
       CASE WHEN elements IS NOT NULL THEN coalesce(passed, 0)::INTEGER END AS skipped_count
FROM payloads LEFT JOIN stops USING (batch_id) LEFT JOIN reached USING (batch_id)"""

ROUTE_CHANGE_RECORDS = f"""{WITH_FEED}
SELECT received_day, source_table, event_name, route, count(*) AS record_count
FROM (SELECT received_at::DATE AS received_day, source_table, event_name, {_ROUTE} AS route FROM records)
GROUP BY ALL"""

DECODE_PROGRESS_IMAGES = f"""{WITH_FEED}
SELECT arrival_no, {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS} FROM {explode_list("progress_writes", "progress_details", outer=True)}"""

DECODE_CAMPAIGN_IMAGES = f"""{WITH_FEED}
SELECT arrival_no, {CAMPAIGN_COLUMNS}, pos, {CAMPAIGN_TASK_COLUMNS} FROM {explode_list("campaign_writes", "campaign_tasks", outer=True)}"""

# attribute_path is omitted because any one of several invalid attributes may be reported.
QUARANTINE_REASONS = f"""{WITH_FEED}
SELECT arrival_no, seq, source_table,
       CASE WHEN source_table IS NULL THEN 'bad_source' WHEN new_image IS NULL THEN 'no_image'
            WHEN image IS NULL THEN 'bad_json' ELSE 'bad_attribute' END AS fault
FROM records WHERE {_ROUTE} LIKE 'bad%'"""

IMAGE_ATTRIBUTE_DRIFT = f"""WITH RECURSIVE {RECORDS_CTE},
walk AS (
    SELECT arrival_no, e.key AS attribute_path, e.value AS tagged FROM records, json_each(image) e
    WHERE source_table IS NOT NULL
    UNION ALL
    SELECT arrival_no, attribute_path || CASE WHEN json_keys(tagged) = ['L'] THEN '[]' ELSE '.' || e.key END, e.value
    FROM walk, json_each(CASE WHEN json_keys(tagged) = ['L'] AND json_type(tagged, '$.L') = 'ARRAY' THEN tagged -> '$.L'
                              WHEN json_keys(tagged) = ['M'] AND json_type(tagged, '$.M') = 'OBJECT'
                                  THEN tagged -> '$.M' END) e)
SELECT source_table, attribute_path, tag, count(*) AS record_count, min(changed_at) AS first_seen,
       max(changed_at) AS last_seen
FROM (SELECT DISTINCT arrival_no, attribute_path, json_keys(tagged)[1] AS tag FROM walk
    WHERE len(json_keys(tagged)) = 1)
JOIN records USING (arrival_no) GROUP BY ALL"""

COMPACT_CHANGE_LOG = f"""{WITH_FEED}
SELECT source_table, user_id, campaign_id, seq, arrival_no, event_name, new_image,
       count(*) OVER item - 1 AS superseded_count
FROM (FROM progress_changes UNION ALL BY NAME FROM campaign_changes)
WINDOW item AS (PARTITION BY source_table, user_id, campaign_id) QUALIFY seq = max(seq) OVER item"""

_OBJECTS_CTE = f"""objects AS (
    SELECT *, split_part(object_key, '/', 2) AS table_name, {json_object("body")} AS document FROM raw_objects
    WHERE starts_with(object_key, 'raw_data/user_campaign/') OR starts_with(object_key, 'raw_data/campaign_info/'))"""


def _select_fields_before(cutoff_date: str) -> str:
    return f"""WITH RECURSIVE {_OBJECTS_CTE},
walk AS (
    SELECT table_name, object_key, e.key AS field_path, []::VARCHAR[] AS above, e.value AS content
    FROM objects, json_each(document) e WHERE make_timestamp(epoch_us(modified_at)) < TIMESTAMP '{cutoff_date}'
    UNION ALL
    SELECT table_name, object_key, field_path || CASE WHEN json_type(content) = 'ARRAY' THEN '[]' ELSE '.' || e.key END,
           list_append(above, field_path), e.value
    FROM walk, json_each(CASE WHEN json_type(content) IN ('ARRAY', 'OBJECT') THEN content END) e),
kinds AS (
    SELECT *, CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY'
           THEN 'array'
                   WHEN 'OBJECT' THEN 'struct' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                   WHEN 'UBIGINT' THEN if(try_cast(content::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
    FROM walk),
fields AS (
    SELECT table_name, field_path, any_value(above) AS above,
           count(DISTINCT object_key) FILTER (kind IS NOT NULL) AS object_count,
           CASE WHEN min(kind) = max(kind) THEN min(kind) WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
               ELSE 'string' END AS field_type
    FROM kinds GROUP BY table_name, field_path)
SELECT table_name, field_path, field_type, object_count FROM fields f
WHERE NOT EXISTS (FROM fields s
    WHERE s.table_name = f.table_name AND s.field_type = 'string' AND list_contains(f.above, s.field_path))"""


CRAWL_RAW_ZONE = _select_fields_before("infinity")

RAW_SCHEMA_HISTORY = " UNION ALL ".join(
    f"SELECT {crawl_no} AS crawl_no, * FROM ({_select_fields_before(cutoff_date)})"
    for crawl_no, cutoff_date in enumerate(
        ["2025-06-01", "2025-08-01", "infinity"], start=1
    )
)

_USERS_WITH_DELETES_CTE = """leaving AS (
    SELECT user_id, make_timestamp(epoch_us(received_at)) AS received_at
    FROM records JOIN change_batches USING (batch_id)
    WHERE event_name = 'REMOVE' AND source_table = 'user_Campaign' AND campaign_id IS NOT NULL)"""

LOOK_UP_USER_OBJECTS = f"""{WITH_BATCH_FEED},
{_USERS_WITH_DELETES_CTE},
found AS (FROM {latest("progress_writes", PROGRESS_OBJECT_KEY, "arrival_no DESC")} SEMI JOIN leaving USING (user_id))
SELECT {PROGRESS_OBJECT_KEY} AS object_key, {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS} FROM {explode_list("found", "progress_details", outer=True)}"""

ERASE_FROM_RAW_ZONE = f"""{WITH_BATCH_FEED},
{_USERS_WITH_DELETES_CTE},
admitted AS (FROM progress_writes ANTI JOIN (FROM leaving WHERE received_at < '2025-06-01') USING (user_id))
SELECT {PROGRESS_OBJECT_KEY} AS object_key, batch_id, {PROGRESS_COLUMNS} FROM {latest("admitted", PROGRESS_OBJECT_KEY, "arrival_no DESC")}"""

BOOKMARKED_RAW_SCAN = f"""WITH {_OBJECTS_CTE}
SELECT object_key,
       CASE WHEN epoch_us(modified_at) < epoch_us(TIMESTAMP '2025-06-01') THEN 1
            WHEN epoch_us(modified_at) < epoch_us(TIMESTAMP '2025-08-01') THEN 2 ELSE 3 END AS run_no,
       table_name, strlen(body) AS body_bytes, document IS NOT NULL AS parsed
FROM objects"""
