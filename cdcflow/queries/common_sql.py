"""Shared DuckDB SQL fragments for the reference queries, independent of the library's table specs."""

PROGRESS_COLUMNS = "user_id, campaign_id, user_campaign_progress_state, created_at, updated_at, total_task_rewards_earned"
TASK_PROGRESS_COLUMNS = "task_id, user_campaign_task_progress_state, validated_at, validation_failure_reason, reward_earned"
CAMPAIGN_COLUMNS = "campaign_id, title, reward_claim_deadline, ends_at_timestamp, created_at, updated_at"
CAMPAIGN_TASK_COLUMNS = "task_id, reward_amount, task_deadline"
CURATED_COLUMNS = f"{PROGRESS_COLUMNS}, {TASK_PROGRESS_COLUMNS}, task_deadline"
STORED_CURATED_COLUMNS = CURATED_COLUMNS.replace(
    "created_at", "nullif(created_at, '') AS created_at"
)
SOURCE_COLUMN_ALIASES = """user_id AS userID, campaign_id AS campaignID,
    user_campaign_progress_state AS userCampaignProgressState, created_at AS createdAt, updated_at AS updatedAt,
    total_task_rewards_earned AS totalTaskRewardsEarned, task_id AS taskID,
    user_campaign_task_progress_state AS userCampaignTaskProgressState, validated_at AS validatedAt,
    validation_failure_reason AS validationFailureReason, reward_earned AS rewardEarned,
    task_deadline AS taskDeadline"""

PROGRESS_OBJECT_KEY = (
    "'raw_data/user_campaign/' || user_id || '_' || created_at || '.json'"
)
CAMPAIGN_OBJECT_KEY = "'raw_data/campaign_info/' || campaign_id || '.json'"
SOURCE_TABLE = "nullif(split_part(split_part(source_arn, ':', 6), '/', 2), '')"


def try_parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END)"


def month(expr: str) -> str:
    return f"(CASE WHEN {try_parse_timestamp(expr)} IS NULL THEN 'unknown' ELSE left({expr}, 7) END)"


def seconds(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def json_object(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END)"


def try_parse_integer(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS INTEGER) END)"


def explode_list(table: str, column: str, outer: bool = False) -> str:
    """Explode a list column into one row per element, with its fields as columns and its index in ``pos``."""
    elements = (
        f"CASE WHEN len({column}) > 0 THEN {column} ELSE [NULL] END"
        if outer
        else column
    )
    return f"""(SELECT * EXCLUDE (element), element.* FROM (
        SELECT *, unnest({elements}) AS element, unnest(range(len({column})))::INTEGER AS pos FROM {table}))"""


def deduplicate_campaign_tasks(campaigns: str, keys: str = "campaign_id") -> str:
    return f"""(SELECT {keys}, pos, {CAMPAIGN_TASK_COLUMNS} FROM {explode_list(campaigns, "campaign_tasks")} WHERE task_id IS NOT NULL
        QUALIFY pos = min(pos) OVER (PARTITION BY {keys}, task_id))"""


def task_rows(progress: str = "user_campaign", campaigns: str = "campaign_info") -> str:
    return f"""(SELECT * FROM {explode_list(progress, "progress_details")}
        JOIN (SELECT campaign_id, {CAMPAIGN_TASK_COLUMNS} FROM {explode_list(campaigns, "campaign_tasks")}) USING (campaign_id, task_id))"""


def latest(table: str, keys: str, order_by: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def filter_valid_puts(puts: str, keys: str) -> str:
    return (
        f"(SELECT DISTINCT * FROM {puts} WHERE "
        + " AND ".join(f"{key} <> ''" for key in keys.split(", "))
        + ")"
    )


RECORDS_CTE = f"""records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
           make_timestamp(epoch_us(changed_at)) AS changed_at),
           {SOURCE_TABLE} AS source_table, {json_object("new_image")} AS image
    FROM change_records)"""

BATCH_RECORDS_CTES = f"""payloads AS (
    SELECT batch_id, CASE WHEN json_type(body, '$.Records') = 'ARRAY' THEN json_extract(body, '$.Records[*]') END
           AS elements
    FROM (SELECT batch_id, {json_object("payload")} AS body FROM change_batches)),
records AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, record_pos) AS arrival_no,
           {SOURCE_TABLE} AS source_table, {json_object("new_image")} AS image
    FROM (SELECT batch_id, record_pos, (r ->> '$.eventName') AS event_name, (r ->> '$.eventSourceARN') AS source_arn,
                 (r ->> '$.seq')::BIGINT AS seq, (r ->> '$.dynamodb.Keys.userID.S') AS user_id,
                 (r ->> '$.dynamodb.Keys.campaignID.S') AS campaign_id, (r ->> '$.dynamodb.NewImage') AS new_image
          FROM (SELECT batch_id, unnest(elements) AS r, unnest(range(len(elements)))::INTEGER AS record_pos
              FROM payloads)))"""

_DECODED_IMAGES_CTES = f"""progress_images AS (
    SELECT * EXCLUDE (user_id, campaign_id), (image ->> '$.userID.S') AS user_id,
           (image ->> '$.campaignID.S') AS campaign_id,
           (image ->> '$.userCampaignProgressState.S') AS user_campaign_progress_state,
           (image ->> '$.createdAt.S') AS created_at, (image ->> '$.updatedAt.S') AS updated_at,
           {try_parse_integer("(image ->> '$.totalTaskRewardsEarned.N')")} AS total_task_rewards_earned,
           CASE WHEN json_type(image, '$.progressDetails.L') = 'ARRAY' THEN list_transform(
               json_extract(image, '$.progressDetails.L[*]'),
               lambda e: struct_pack(
                   task_id := (e ->> '$.M.taskID.S'),
                   user_campaign_task_progress_state := (e ->> '$.M.userCampaignTaskProgressState.S'),
                   validated_at := (e ->> '$.M.validatedAt.S'),
                   validation_failure_reason := (e ->> '$.M.validationFailureReason.S'),
                   reward_earned := {try_parse_integer("(e ->> '$.M.rewardEarned.N')")})) END AS progress_details
    FROM records WHERE source_table = 'user_Campaign'),
campaign_images AS (
    SELECT * EXCLUDE (user_id, campaign_id), (image ->> '$.campaignID.S') AS campaign_id,
           (image ->> '$.title.S') AS title,
           (image ->> '$.rewardClaimDeadline.S') AS reward_claim_deadline,
           (image ->> '$.endsAtTimestamp.S') AS ends_at_timestamp,
           (image ->> '$.createdAt.S') AS created_at, (image ->> '$.updatedAt.S') AS updated_at,
           CASE WHEN json_type(image, '$.campaignTasks.L') = 'ARRAY' THEN list_transform(
               json_extract(image, '$.campaignTasks.L[*]'),
               lambda e: struct_pack(
                   task_id := (e ->> '$.M.taskID.S'),
                   reward_amount := {try_parse_integer("(e ->> '$.M.rewardAmount.N')")},
                   task_deadline := (e ->> '$.M.taskDeadline.S'))) END AS campaign_tasks
    FROM records WHERE source_table = 'campaignInfo')"""


def has_no_nulls(scalar_columns: str, list_column: str, fields: str) -> str:
    """Build a predicate that checks an item has no nulls in its scalar columns or list elements."""
    any_field_null = " OR ".join(f"e.{field} IS NULL" for field in fields.split(", "))
    scalars_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in scalar_columns.split(", ")
    )
    return f"{scalars_not_null} AND len(list_filter({list_column}, lambda e: {any_field_null})) = 0"


def _changes(table: str, source_table: str, keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""{table}_changes AS (
    SELECT *, event_name = 'REMOVE' AS deleted FROM (
        SELECT * FROM {table}_writes UNION ALL BY NAME
        SELECT * EXCLUDE (user_id, campaign_id), {keys} FROM records
        WHERE event_name = 'REMOVE' AND source_table = '{source_table}' AND {keys_not_null})
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_no) = 1)"""


_WRITES_AND_CHANGES_CTES = f"""{_DECODED_IMAGES_CTES},
progress_writes AS (
    SELECT * FROM progress_images WHERE event_name IN ('INSERT', 'MODIFY')
           AND {has_no_nulls(PROGRESS_COLUMNS, "progress_details", TASK_PROGRESS_COLUMNS)}),
campaign_writes AS (
    SELECT * FROM campaign_images WHERE event_name IN ('INSERT', 'MODIFY')
           AND {has_no_nulls(CAMPAIGN_COLUMNS, "campaign_tasks", CAMPAIGN_TASK_COLUMNS)}),
written AS (SELECT arrival_no FROM progress_writes UNION ALL SELECT arrival_no FROM campaign_writes),
{_changes("progress", "user_Campaign", "user_id, campaign_id")},
{_changes("campaign", "campaignInfo", "campaign_id")}"""

WITH_RECORDS = f"WITH {RECORDS_CTE}"
WITH_FEED = f"WITH {RECORDS_CTE},\n{_WRITES_AND_CHANGES_CTES}"
WITH_BATCH_FEED = f"WITH {BATCH_RECORDS_CTES},\n{_WRITES_AND_CHANGES_CTES}"


def merge_changes(export: str, changes: str, keys: str) -> str:
    """Apply the changes to the export in ``seq`` order and select the non-deleted items."""
    combined = f"(SELECT * FROM {changes} UNION ALL BY NAME SELECT *, false AS deleted FROM {export})"
    return f"(SELECT * FROM {latest(combined, keys, 'seq DESC NULLS LAST')} WHERE NOT deleted)"


def select_raw_zone_objects(position_columns: str) -> str:
    """Select the last write to arrive for each raw-zone object; ``position_columns`` locate it in the feed."""
    writes = f"""(
    SELECT {PROGRESS_OBJECT_KEY} AS object_key, arrival_no AS turn, {position_columns}, user_id, campaign_id, updated_at,
           list_transform(progress_details, lambda e: e.reward_earned) AS rewards FROM progress_writes
    UNION ALL
    SELECT {CAMPAIGN_OBJECT_KEY}, arrival_no, {position_columns}, NULL, campaign_id, updated_at,
           list_transform(campaign_tasks, lambda e: e.reward_amount) FROM campaign_writes)"""
    return f"""SELECT object_key, {position_columns}, user_id, campaign_id, updated_at, len(rewards)::INTEGER AS task_count,
       coalesce(list_sum(rewards), 0)::BIGINT AS reward_sum
FROM {latest(writes, "object_key", "turn DESC")}"""


def _encode_attribute(value: str, tag: str = "S", content: str | None = None) -> str:
    content = content or f"{value}::VARCHAR"
    return f"CASE WHEN {value} IS NULL THEN json_object('NULL', true) ELSE json_object('{tag}', {content}) END"


def _encode_list_attribute(column: str, element: str) -> str:
    return _encode_attribute(
        column,
        "L",
        f"list_transform({column}, lambda e: {_encode_attribute('e', 'M', element)})",
    )


_TASK_PROGRESS_IMAGE = f"""json_object(
    'taskID', {_encode_attribute("e.task_id")}, 'userCampaignTaskProgressState', {_encode_attribute("e.user_campaign_task_progress_state")},
    'validatedAt', {_encode_attribute("e.validated_at")}, 'validationFailureReason', {_encode_attribute("e.validation_failure_reason")},
    'rewardEarned', {_encode_attribute("e.reward_earned", "N")})"""

_CAMPAIGN_TASK_IMAGE = f"""json_object(
    'taskID', {_encode_attribute("e.task_id")}, 'rewardAmount', {_encode_attribute("e.reward_amount", "N")}, 'taskDeadline',
    {_encode_attribute("e.task_deadline")})"""

PROGRESS_IMAGE = f"""json_object(
    'userID', {_encode_attribute("user_id")}, 'campaignID', {_encode_attribute("campaign_id")},
    'userCampaignProgressState', {_encode_attribute("user_campaign_progress_state")},
    'createdAt', {_encode_attribute("created_at")}, 'updatedAt', {_encode_attribute("updated_at")},
    'totalTaskRewardsEarned', {_encode_attribute("total_task_rewards_earned", "N")},
    'progressDetails', {_encode_list_attribute("progress_details", _TASK_PROGRESS_IMAGE)})::VARCHAR"""

CAMPAIGN_IMAGE = f"""json_object(
    'campaignID', {_encode_attribute("campaign_id")}, 'title', {_encode_attribute("title")}, 'rewardClaimDeadline',
    {_encode_attribute("reward_claim_deadline")},
    'endsAtTimestamp', {_encode_attribute("ends_at_timestamp")}, 'createdAt', {_encode_attribute("created_at")}, 'updatedAt',
    {_encode_attribute("updated_at")},
    'campaignTasks', {_encode_list_attribute("campaign_tasks", _CAMPAIGN_TASK_IMAGE)})::VARCHAR"""


def changed_columns(columns: str) -> str:
    """Build an expression for the comma-separated names of columns that differ between tables ``a`` and ``b``."""
    return (
        "concat_ws(',', "
        + ", ".join(
            f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
            for c in columns.split(", ")
        )
        + ")"
    )
