"""DuckDB SQL reference implementations of the queries in :mod:`cdcflow.queries.building_blocks`."""

from cdcflow.queries.common_sql import (
    CAMPAIGN_COLUMNS,
    PROGRESS_COLUMNS,
    CAMPAIGN_TASK_COLUMNS,
    PROGRESS_IMAGE,
    PROGRESS_OBJECT_KEY,
    SOURCE_COLUMN_ALIASES,
    TASK_PROGRESS_COLUMNS,
    WITH_BATCH_FEED,
    WITH_FEED,
    WITH_RECORDS,
    changed_columns,
    latest,
    month,
    task_rows,
    explode_list,
)
from cdcflow.queries.loads_sql import upsert_puts

JSON_ROUND_TRIP = f"""
SELECT {PROGRESS_OBJECT_KEY} AS object_key, {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS}
FROM {explode_list('user_campaign', 'progress_details', outer=True)}"""

TABLE_BY_NAME = f"SELECT {CAMPAIGN_COLUMNS}, pos, {CAMPAIGN_TASK_COLUMNS} FROM {explode_list('campaign_info', 'campaign_tasks', outer=True)}"

NEW_FILES_PER_RUN = f"""
{WITH_RECORDS} SELECT arrival_no, seq, if(received_at < TIMESTAMP '2025-08-01', 1, 2) AS run_no FROM records"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE (nullif(created_at, '') AS created_at)
FROM (SELECT {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS} FROM {explode_list("progress_items", "progress_details", outer=True)})"""

MONTHLY_PARTITION_SIZES = f"""
SELECT {month('created_at')} AS created_month, count(*) AS row_count FROM {task_rows()} GROUP BY ALL"""

TASK_SUMMARY_IN_SQL = f"""
SELECT task_id, count(*) AS row_count, count(DISTINCT campaign_id) AS campaign_count,
       sum(reward_earned)::BIGINT AS reward_sum
FROM {task_rows()} GROUP BY task_id"""

INSERT_AND_MODIFY_RECORDS = """
SELECT arrival_no, seq, event_name, user_id, campaign_id FROM change_records WHERE event_name IN ('INSERT', 'MODIFY')"""

RECORDS_BY_TABLE = f"""{WITH_RECORDS}
SELECT if(source_table = 'user_Campaign', 'user_campaign', 'campaign_info') AS table_name, arrival_no, event_name
FROM records WHERE source_table IN ('user_Campaign', 'campaignInfo')"""

SOURCE_TABLES = (
    f"{WITH_RECORDS} SELECT arrival_no, source_arn, source_table FROM records"
)

BATCH_PROGRESS_ITEMS = f"""{WITH_BATCH_FEED}
SELECT batch_id, record_pos, {PROGRESS_COLUMNS}, pos, {TASK_PROGRESS_COLUMNS} FROM {explode_list("progress_writes", "progress_details", outer=True)}"""

BATCH_CAMPAIGN_ITEMS = f"""{WITH_BATCH_FEED}
SELECT batch_id, record_pos, {CAMPAIGN_COLUMNS}, pos, {CAMPAIGN_TASK_COLUMNS}
FROM {explode_list("campaign_writes", "campaign_tasks", outer=True)}"""

IMAGE_STRINGS = f"{WITH_FEED} SELECT arrival_no, user_campaign_progress_state AS state, created_at FROM progress_images"

IMAGE_INTEGERS = f"""{WITH_FEED}
SELECT arrival_no, (image ->> '$.totalTaskRewardsEarned.N') AS number_text, total_task_rewards_earned AS number
FROM progress_images"""

IMAGE_LISTS = f"{WITH_FEED} SELECT arrival_no, pos, {TASK_PROGRESS_COLUMNS} FROM {explode_list('progress_images', 'progress_details')}"

TYPED_IMAGES = (
    f"SELECT user_id, created_at, {PROGRESS_IMAGE} AS new_image FROM user_campaign"
)

OBJECT_KEYS = f"SELECT user_id, campaign_id, {PROGRESS_OBJECT_KEY} AS object_key FROM progress_items"

CAMPAIGNS_AS_JSON = """
SELECT campaign_id, json_object(
    'campaignID', campaign_id, 'title', title, 'rewardClaimDeadline', reward_claim_deadline, 'endsAtTimestamp',
    ends_at_timestamp,
    'createdAt', created_at, 'updatedAt', updated_at,
    'campaignTasks', list_transform(campaign_tasks, lambda e: CASE WHEN e IS NOT NULL THEN json_object(
        'taskID', e.task_id, 'rewardAmount', e.reward_amount, 'taskDeadline', e.task_deadline) END))::VARCHAR AS body
FROM campaign_info"""

PUT_KEY_ERRORS = """
SELECT put_no, user_id, campaign_id,
       CASE WHEN coalesce(user_id, '') = '' THEN 'user_id' WHEN coalesce(campaign_id, '') = '' THEN 'campaign_id' END
           AS bad_column,
       CASE WHEN user_id IS NULL THEN 'null_key' WHEN user_id = '' THEN 'empty_key'
            WHEN campaign_id IS NULL THEN 'null_key' WHEN campaign_id = '' THEN 'empty_key' END AS reason
FROM progress_puts"""

EXPLODED_TASK_IDS = f"""
SELECT user_id, campaign_id, created_at, pos, task_id FROM {explode_list('user_campaign', 'progress_details')}"""

FLATTENED_TASKS = f"""
SELECT {PROGRESS_COLUMNS}, {", ".join(f"{field} AS progress_details_{field}" for field in TASK_PROGRESS_COLUMNS.split(", "))}
FROM {explode_list("user_campaign", "progress_details")}"""

PREFIXED_CAMPAIGNS = f"""
SELECT {', '.join(f'{column} AS right_{column}' for column in CAMPAIGN_COLUMNS.split(', '))} FROM campaign_info"""

TASK_ROWS_BY_ATTRIBUTE = f"SELECT {SOURCE_COLUMN_ALIASES} FROM {task_rows()}"

TASKS_WITH_DEFINITIONS = f"""
SELECT user_id, campaign_id, task_id, reward_earned, title AS right_title, offered.pos AS right_pos,
       reward_amount AS right_reward_amount, task_deadline AS right_task_deadline
FROM {explode_list("user_campaign", "progress_details")} JOIN {explode_list("campaign_info", "campaign_tasks")} offered
USING (campaign_id, task_id)"""

UPSERTED_ITEMS = f"""
SELECT put_no, {PROGRESS_COLUMNS}, len(progress_details)::INTEGER AS task_count
FROM {upsert_puts("progress_items", "progress_puts", "user_id, campaign_id")}"""

RAW_ZONE_CATCH_UP = f"""
SELECT * FROM (
    SELECT user_id, campaign_id, created_at,
           CASE WHEN a.user_id IS NULL THEN 'INSERT' WHEN b.user_id IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
               AS event_name,
           CASE WHEN event_name = 'MODIFY' THEN {changed_columns(f"{PROGRESS_COLUMNS}, progress_details")} END AS changed_columns
    FROM (SELECT DISTINCT * FROM user_campaign) a
    FULL JOIN (SELECT DISTINCT * FROM progress_items) b USING (user_id, campaign_id, created_at))
WHERE changed_columns IS DISTINCT FROM ''"""

LAST_RECORD_PER_KEY = f"""{WITH_RECORDS}
SELECT source_table, user_id, campaign_id, arrival_no, seq, event_name
FROM {latest("records", "source_table, user_id, campaign_id", "arrival_no DESC")}"""
