"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.workflows`."""

from cdcflow.queries.common_sql import (
    CAMPAIGN_COLUMNS,
    CURATED_COLUMNS,
    PROGRESS_COLUMNS,
    CAMPAIGN_TASK_COLUMNS,
    PROGRESS_OBJECT_KEY,
    SOURCE_COLUMN_ALIASES,
    STORED_CURATED_COLUMNS,
    TASK_PROGRESS_COLUMNS,
    WITH_BATCH_FEED,
    WITH_FEED,
    filter_valid_puts,
    has_no_nulls,
    try_parse_integer,
    json_object,
    latest,
    merge_changes,
    month,
    task_rows,
    explode_list,
    try_parse_timestamp,
)

RAW_TASK_ROWS = f"SELECT {CURATED_COLUMNS} FROM {task_rows()}"

TASK_PROGRESS_ETL = f"SELECT {STORED_CURATED_COLUMNS} FROM {task_rows()}"


def _text(json_expr: str, field: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{field}') = 'VARCHAR' THEN ({json_expr} ->> '$.{field}') END"


def _extract_json_integer(json_expr: str, field: str) -> str:
    value = try_parse_integer(f"({json_expr} ->> '$.{field}')")
    return f"CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


_WITH_RAW_ITEMS = f"""
WITH objects AS (SELECT object_key, modified_at, {json_object("body")} AS o FROM raw_objects),
progress AS (
    SELECT o, modified_at, {_text("o", "userID")} AS user_id, {_text("o", "campaignID")} AS campaign_id,
           {_text("o", "userCampaignProgressState")} AS user_campaign_progress_state,
           {_text("o", "createdAt")} AS created_at, {_text("o", "updatedAt")} AS updated_at,
           {_extract_json_integer("o", "totalTaskRewardsEarned")} AS total_task_rewards_earned,
           list_transform(json_extract(o, '$.progressDetails[*]'), lambda e: struct_pack(
               task_id := {_text("e", "taskID")},
               user_campaign_task_progress_state := {_text("e", "userCampaignTaskProgressState")},
               validated_at := {_text("e", "validatedAt")},
               validation_failure_reason := {_text("e", "validationFailureReason")},
               reward_earned := {_extract_json_integer("e", "rewardEarned")})) AS progress_details
    FROM objects WHERE starts_with(object_key, 'raw_data/user_campaign/')),
campaigns AS (
    SELECT {_text("o", "campaignID")} AS campaign_id,
           list_transform(json_extract(o, '$.campaignTasks[*]'), lambda e: struct_pack(
               task_id := {_text("e", "taskID")}, reward_amount := 0, task_deadline := {_text("e", "taskDeadline")}))
                   AS campaign_tasks
    FROM objects WHERE starts_with(object_key, 'raw_data/campaign_info/'))"""

RAW_ZONE_TO_CURATED = f"{_WITH_RAW_ITEMS} SELECT {STORED_CURATED_COLUMNS} FROM {task_rows('progress', 'campaigns')}"

EVOLVE_CURATED_SCHEMA = f"""{_WITH_RAW_ITEMS}
SELECT {STORED_CURATED_COLUMNS}, CASE WHEN json_type(later, '$.trial') = 'BOOLEAN' THEN (later ->> '$.trial')::BOOLEAN END AS trial,
       CASE WHEN json_type(later, '$.boost') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (later ->> '$.boost')::DOUBLE END
           AS boost,
       {_text("later", "device.kind")} AS device_kind
FROM (SELECT *, CASE WHEN epoch(modified_at) >= epoch(TIMESTAMP '2025-07-01') THEN o END AS later
      FROM {task_rows("progress", "campaigns")})"""


def _select_partitions_after_run(run_no: int) -> str:
    def select_latest_writes(writes: str, key: str) -> str:
        return latest(
            f"(FROM {writes} JOIN seen USING (batch_id) WHERE first_run <= {run_no})",
            key,
            "arrival_no DESC",
        )

    return f"""
SELECT {run_no} AS run_no, nullif(created_at, '') AS created_at,
       (SELECT count(*) FROM seen WHERE first_run = {run_no}) AS batches_read, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, sum(reward_earned)::BIGINT AS reward_sum,
       max(task_deadline) AS last_deadline
FROM {task_rows(select_latest_writes("progress_writes", PROGRESS_OBJECT_KEY), select_latest_writes("campaign_writes", "campaign_id"))} GROUP BY 2"""


SCHEDULED_FEED_RUNS = f"""{WITH_BATCH_FEED},
seen AS (
    SELECT batch_id, CASE WHEN at_month < '2025-06' AND at_month <> '2025-04' THEN 1 WHEN at_month < '2025-08' THEN 2
                     ELSE 3 END AS first_run
    FROM (SELECT batch_id, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS at_month FROM change_batches))
{" UNION ALL ".join(map(_select_partitions_after_run, range(1, 5)))}"""

FEED_TO_CURATED_TABLE = f"""{WITH_BATCH_FEED},
progress AS {latest("progress_writes", PROGRESS_OBJECT_KEY, "arrival_no DESC")},
campaigns AS {latest("campaign_writes", "campaign_id", "arrival_no DESC")}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""

FEED_TO_FAITHFUL_TABLE = f"""{WITH_BATCH_FEED},
progress AS (SELECT * FROM {latest("progress_changes", "user_id, campaign_id", "seq DESC")} WHERE NOT deleted),
campaigns AS (SELECT * FROM {latest("campaign_changes", "campaign_id", "seq DESC")} WHERE NOT deleted)
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""


def _select_emitted_writes(
    puts: str, keys: str, scalar_columns: str, list_column: str, element_fields: str
) -> str:
    item_expr = f"row({scalar_columns}, {list_column})"
    return f"""(SELECT * FROM (
        SELECT * FROM {filter_valid_puts(puts, keys)}
        QUALIFY {item_expr} IS DISTINCT FROM lag({item_expr}) OVER (PARTITION BY {keys} ORDER BY put_no))
    WHERE {has_no_nulls(scalar_columns, list_column, element_fields)})"""


PUTS_TO_CURATED_TABLE = f"""
WITH progress_feed AS {_select_emitted_writes("progress_puts", "user_id, campaign_id", PROGRESS_COLUMNS, "progress_details", TASK_PROGRESS_COLUMNS)},
campaign_feed AS {_select_emitted_writes("campaign_puts", "campaign_id", CAMPAIGN_COLUMNS, "campaign_tasks", CAMPAIGN_TASK_COLUMNS)},
progress AS {latest("progress_feed", "user_id, created_at", "put_no DESC")},
campaigns AS {latest("campaign_feed", "campaign_id", "put_no DESC")}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""

REFRESH_CURATED_TABLE = f"""{WITH_FEED},
progress_versions AS (FROM progress_writes UNION ALL BY NAME FROM user_campaign),
campaign_versions AS (FROM campaign_writes UNION ALL BY NAME FROM campaign_info),
progress AS {latest("progress_versions", "user_id, created_at", "arrival_no DESC NULLS LAST")},
campaigns AS {latest("campaign_versions", "campaign_id", "arrival_no DESC NULLS LAST")}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""

REFRESH_FAITHFUL_TABLE = f"""{WITH_FEED},
progress AS {merge_changes("progress_items", "progress_changes", "user_id, campaign_id")},
campaigns AS {merge_changes("campaign_info", "campaign_changes", "campaign_id")}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""

REGISTER_CURATED_PARTITIONS = f"""
SELECT created_at, CASE WHEN created_at >= '2025-06' THEN 2 ELSE 1 END AS load_no, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, min(campaign_id) AS min_campaign_id
FROM ({TASK_PROGRESS_ETL}) GROUP BY created_at"""

CURATED_SQL_BY_PERIOD = f"""
SELECT campaign_id, user_campaign_task_progress_state, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(reward_earned), 0)::BIGINT AS reward_sum, max(task_deadline) AS last_deadline
FROM {task_rows()} WHERE created_at >= '2025-05-01' AND created_at < '2025-06-01' GROUP BY ALL"""

_IN_APRIL = "coalesce(created_at >= '2025-04-01' AND created_at < '2025-05-01', false)"

BACKFILL_CURATED_RANGE = f"""
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows()} WHERE NOT {_IN_APRIL}
UNION ALL SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress_items")} WHERE {_IN_APRIL}"""

PURGE_DELETED_ITEMS = f"""{WITH_FEED}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows()}
ANTI JOIN (SELECT * FROM {latest("progress_changes", "user_id, campaign_id", "seq DESC")} WHERE deleted)
USING (user_id, campaign_id)"""

ERASE_USER_DATA = f"""{WITH_FEED},
dated AS (SELECT *, received_at < '2025-08-01' AS is_early FROM records),
requests AS (
    SELECT DISTINCT user_id FROM dated WHERE is_early AND event_name = 'REMOVE' AND source_table = 'user_Campaign'
    AND user_id IS NOT NULL AND campaign_id IS NOT NULL),
stored AS (
    SELECT 'change_log' AS store, campaign_id, user_id, {_text("image", "userID.S")} AS image_user, is_early FROM dated
    UNION ALL SELECT 'raw_zone', campaign_id, user_id, NULL, true FROM user_campaign
    UNION ALL SELECT 'curated', campaign_id, user_id, NULL, true FROM {task_rows()})
SELECT store, campaign_id, count(*) FILTER (theirs AND is_early) AS erased_rows,
       count(*) FILTER (theirs AND NOT is_early) AS held_back_rows, count(*) FILTER (NOT theirs) AS kept_rows
FROM (SELECT *, coalesce(user_id IN (FROM requests) OR image_user IN (FROM requests), false) AS theirs FROM stored)
GROUP BY ALL"""


def _upsert_writes(target: str, writes: str, keys: str) -> str:
    unmatched_rows = f"FROM {target} ANTI JOIN {writes} USING ({keys})"
    return f"(FROM {latest(writes, keys, 'arrival_no DESC')} UNION ALL BY NAME {unmatched_rows})"


KEEP_REPAIRS_THROUGH_REFRESH = f"""{WITH_FEED},
deletes AS (FROM {latest("progress_changes", "user_id, campaign_id", "seq DESC")} WHERE deleted),
requests AS (FROM progress_items WHERE user_campaign_progress_state = 'EXPIRED' AND len(progress_details) = 0),
early_progress AS (FROM progress_writes WHERE received_at < '2025-08-01'),
late_progress AS (
    FROM progress_writes w ANTI JOIN requests USING (user_id)
    ANTI JOIN deletes d ON d.user_id = w.user_id AND d.campaign_id = w.campaign_id AND w.seq <= d.seq
    WHERE received_at >= '2025-08-01'),
early_campaigns AS (FROM campaign_writes WHERE received_at < '2025-08-01'),
late_campaigns AS (FROM campaign_writes WHERE received_at >= '2025-08-01'),
backfilled AS (FROM user_campaign WHERE NOT starts_with(created_at, '2025-04')
               UNION ALL FROM progress_items WHERE starts_with(created_at, '2025-04')),
refreshed AS {_upsert_writes("backfilled", "early_progress", "user_id, created_at")},
repaired AS (FROM refreshed ANTI JOIN deletes USING (user_id, campaign_id) ANTI JOIN requests USING (user_id)),
progress AS {_upsert_writes("repaired", "late_progress", "user_id, created_at")},
revised AS {_upsert_writes("campaign_info", "early_campaigns", "campaign_id")},
campaigns AS {_upsert_writes("revised", "late_campaigns", "campaign_id")}
SELECT {STORED_CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""


def _aggregate_item_totals(export_table: str) -> str:
    rows = task_rows(
        merge_changes(export_table, "progress_changes", "user_id, campaign_id")
    )
    return f"(SELECT user_id, campaign_id, count(*) AS size, sum(reward_earned) AS reward FROM {rows} GROUP BY ALL)"


RESYNC_AFTER_FEED_GAP = f"""{WITH_FEED},
sides AS (
    SELECT user_id, campaign_id, 'change' AS side, NULL AS item FROM progress_changes
    UNION ALL SELECT user_id, campaign_id, 'backup', to_json(t)::VARCHAR FROM progress_backup t
    UNION ALL SELECT user_id, campaign_id, 'export', to_json(t)::VARCHAR FROM progress_items t),
actions AS (
    SELECT user_id, campaign_id,
           CASE WHEN bool_or(side = 'change') THEN 'newer' WHEN bool_and(side = 'export') THEN 'added'
                WHEN bool_and(side = 'backup') THEN 'removed' WHEN min(item) <> max(item) THEN 'replaced'
                ELSE 'unchanged' END AS action
    FROM sides GROUP BY ALL)
SELECT user_id, campaign_id, action, coalesce(b.size, 0) AS rows_before, coalesce(a.size, 0) AS rows_after,
       coalesce(b.reward, 0)::BIGINT AS reward_before, coalesce(a.reward, 0)::BIGINT AS reward_after
FROM actions LEFT JOIN {_aggregate_item_totals("progress_backup")} b USING (user_id, campaign_id)
LEFT JOIN {_aggregate_item_totals("progress_items")} a USING (user_id, campaign_id)"""

REPARTITION_CURATED_BY_MONTH = (
    f"SELECT *, {month('created_at')} AS created_month FROM ({TASK_PROGRESS_ETL})"
)

EXPORT_CURATED_FOLDER = f"SELECT {SOURCE_COLUMN_ALIASES} FROM ({TASK_PROGRESS_ETL})"

CURATED_ROW_DELTA = f"""
SELECT {CURATED_COLUMNS}, sum(sign)::BIGINT AS delta
FROM (SELECT {CURATED_COLUMNS}, 1 AS sign FROM {task_rows("progress_items")} UNION ALL SELECT {CURATED_COLUMNS}, -1
    FROM {task_rows("progress_backup")})
GROUP BY ALL HAVING sum(sign) <> 0"""

FLATTEN_CAMPAIGN_TASKS = f"""
SELECT COLUMNS('(.*)') AS 'right_\\1'
FROM (SELECT {CAMPAIGN_COLUMNS}, len(campaign_tasks)::INTEGER AS task_count, pos, {CAMPAIGN_TASK_COLUMNS}
    FROM {explode_list("campaign_info", "campaign_tasks")})"""

TASK_PROGRESS_KEEP_UNMATCHED = f"""
SELECT {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS}, task_deadline,
       CASE WHEN pos IS NULL THEN 'no_tasks' WHEN found THEN 'matched'
            WHEN campaign_id IN (SELECT campaign_id FROM campaign_info) THEN 'unknown_task' ELSE 'unknown_campaign' END
                AS match_status
FROM {explode_list("user_campaign", "progress_details", outer=True)}
LEFT JOIN (SELECT campaign_id, task_id, task_deadline, true AS found FROM {explode_list("campaign_info", "campaign_tasks")})
USING (campaign_id, task_id)"""

_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "validated_at", "task_deadline")

TYPED_TASK_PROGRESS = f"""
SELECT user_id, campaign_id, task_id, user_campaign_task_progress_state AS task_state,
       reward_earned::BIGINT AS reward_earned,
       {", ".join(f"{try_parse_timestamp(f't.{name}')} AS {name}" for name in _TIMESTAMP_COLUMNS)},
       {" + ".join(f"(coalesce(t.{name}, '') <> '' AND {try_parse_timestamp(f't.{name}')} IS NULL)::INTEGER" for name in _TIMESTAMP_COLUMNS)}
           AS bad_time_count
FROM {task_rows()} t"""
