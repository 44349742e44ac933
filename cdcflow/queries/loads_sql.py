"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.loads`."""

from cdcflow.queries.common_sql import (
    CAMPAIGN_COLUMNS,
    CAMPAIGN_IMAGE,
    PROGRESS_COLUMNS,
    CAMPAIGN_TASK_COLUMNS,
    PROGRESS_IMAGE,
    PROGRESS_OBJECT_KEY,
    TASK_PROGRESS_COLUMNS,
    WITH_FEED,
    filter_valid_puts,
    changed_columns,
    has_no_nulls,
    latest,
    explode_list,
)


def upsert_puts(snapshot_table: str, puts_table: str, keys: str) -> str:
    return latest(
        f"(FROM {filter_valid_puts(puts_table, keys)} UNION ALL BY NAME FROM {snapshot_table})",
        keys,
        "put_no DESC NULLS LAST",
    )


def _copy(
    cte_prefix: str,
    source_table: str,
    snapshot_table: str,
    keys: str,
    scalar_columns: str,
    list_column: str,
    element_fields: str,
    reward_field: str,
) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    versions = f"""(
        SELECT arrival_no, {scalar_columns}, {list_column} FROM {cte_prefix}_writes
        UNION ALL BY NAME FROM {snapshot_table} WHERE {has_no_nulls(scalar_columns, list_column, element_fields)}
        UNION ALL BY NAME SELECT arrival_no, {keys} FROM records
        WHERE event_name = 'REMOVE' AND source_table = '{source_table}' AND {keys_not_null})"""
    return f"""
SELECT '{source_table}' AS source_table, {"user_id" if "user_id" in keys else "NULL"}, campaign_id, arrival_no, updated_at,
       len({list_column})::INTEGER AS task_count,
       coalesce(list_sum(list_transform({list_column}, lambda e: e.{reward_field})), 0)::BIGINT AS reward_sum
FROM {latest(versions, keys, "arrival_no DESC NULLS LAST")} WHERE updated_at IS NOT NULL"""


_ITEM_KEY = "user_id, campaign_id"
_PROGRESS_REPLICA = _copy(
    "progress",
    "user_Campaign",
    "progress_items",
    _ITEM_KEY,
    PROGRESS_COLUMNS,
    "progress_details",
    TASK_PROGRESS_COLUMNS,
    "reward_earned",
)
_CAMPAIGN_REPLICA = _copy(
    "campaign",
    "campaignInfo",
    "campaign_info",
    "campaign_id",
    CAMPAIGN_COLUMNS,
    "campaign_tasks",
    CAMPAIGN_TASK_COLUMNS,
    "reward_amount",
)
BOOTSTRAP_REPLICA_WITHOUT_SEQ = (
    f"{WITH_FEED}{_PROGRESS_REPLICA} UNION ALL {_CAMPAIGN_REPLICA}"
)

LOAD_PROGRESS_ITEMS = f"""
SELECT {PROGRESS_COLUMNS}, put_no, pos, {TASK_PROGRESS_COLUMNS}
FROM {explode_list(upsert_puts("progress_items", "progress_puts", "user_id, campaign_id"), "progress_details", outer=True)}"""

LOAD_CAMPAIGN_ITEMS = f"""
SELECT {CAMPAIGN_COLUMNS}, put_no, pos, {CAMPAIGN_TASK_COLUMNS}
FROM {explode_list(upsert_puts("campaign_info", "campaign_puts", "campaign_id"), "campaign_tasks", outer=True)}"""

REFUSED_PUTS_REPORT = """
SELECT load_name, put_no, user_id, campaign_id, bad_column,
       if(if(bad_column = 'user_id', user_id, campaign_id) IS NULL, 'null_key', 'empty_key') AS reason,
       count(*) AS attempts
FROM (SELECT 'progress_puts' AS load_name, put_no, user_id, campaign_id,
             CASE WHEN coalesce(user_id, '') = '' THEN 'user_id' WHEN coalesce(campaign_id, '') = ''
                 THEN 'campaign_id' END AS bad_column
      FROM progress_puts
      UNION ALL
      SELECT 'campaign_puts', put_no, NULL, campaign_id, CASE WHEN coalesce(campaign_id, '') = '' THEN 'campaign_id' END
      FROM campaign_puts)
WHERE bad_column IS NOT NULL GROUP BY ALL"""

EMIT_PROGRESS_CHANGE_FEED = f"""
SELECT put_no, if(earlier IS NULL, 'INSERT', 'MODIFY') AS event_name, user_id, campaign_id, task_count, new_image
FROM (SELECT *, lag(new_image) OVER (PARTITION BY user_id, campaign_id ORDER BY put_no NULLS FIRST) AS earlier
      FROM (SELECT put_no, user_id, campaign_id, len(progress_details)::INTEGER AS task_count,
          {PROGRESS_IMAGE} AS new_image
            FROM (FROM {filter_valid_puts("progress_puts", "user_id, campaign_id")} UNION ALL BY NAME FROM progress_items)))
WHERE put_no IS NOT NULL AND new_image IS DISTINCT FROM earlier"""

SEED_FEED_FROM_TABLES = f"""
SELECT source_table, user_id, campaign_id, 'INSERT' AS event_name,
       (len(string_split(new_image, '{{"NULL":true}}')) - 1)::INTEGER AS null_count, new_image
FROM (SELECT 'user_Campaign' AS source_table, user_id, campaign_id, {PROGRESS_IMAGE} AS new_image FROM progress_items
      UNION ALL SELECT 'campaignInfo', NULL, campaign_id, {CAMPAIGN_IMAGE} FROM campaign_info)"""

DIFF_PROGRESS_SNAPSHOTS = f"""
SELECT * FROM (
    SELECT user_id, campaign_id,
           CASE WHEN a.user_id IS NULL THEN 'INSERT' WHEN b.user_id IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
               AS event_name,
           CASE WHEN event_name = 'MODIFY' THEN {changed_columns(f"{PROGRESS_COLUMNS}, progress_details")} END AS changed_columns,
           a.user_campaign_progress_state AS old_state, b.user_campaign_progress_state AS new_state,
           a.total_task_rewards_earned AS old_total, b.total_task_rewards_earned AS new_total
    FROM progress_backup a FULL JOIN progress_items b USING (user_id, campaign_id))
WHERE changed_columns IS DISTINCT FROM ''"""

EXPORT_RAW_OBJECTS = f"""
SELECT user_id, campaign_id, {PROGRESS_OBJECT_KEY} AS object_key, count(*) OVER (PARTITION BY {PROGRESS_OBJECT_KEY}) AS key_holders,
       json_object(
           'userID', user_id, 'campaignID', campaign_id, 'userCampaignProgressState', user_campaign_progress_state,
           'createdAt', created_at, 'updatedAt', updated_at, 'totalTaskRewardsEarned', total_task_rewards_earned,
           'progressDetails', list_transform(progress_details, lambda e: CASE WHEN e IS NOT NULL THEN json_object(
               'taskID', e.task_id, 'userCampaignTaskProgressState', e.user_campaign_task_progress_state, 'validatedAt',
               e.validated_at,
               'validationFailureReason', e.validation_failure_reason, 'rewardEarned', e.reward_earned) END))::VARCHAR
                   AS body
FROM progress_items WHERE created_at IS NOT NULL"""
