"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.streams` over the full feed."""

from cdcflow.queries import building_blocks_sql, feed_sql, workflows_sql
from cdcflow.queries.common_sql import (
    CURATED_COLUMNS,
    WITH_FEED,
    WITH_RECORDS,
    latest,
    merge_changes,
    seconds,
    task_rows,
    explode_list,
    select_raw_zone_objects,
)

STREAM_CAPTURE_RAW_ZONE = f"{WITH_FEED}\n{select_raw_zone_objects('arrival_no')}"

STREAM_CAPTURE_BATCHES = feed_sql.CAPTURE_RAW_ZONE

STREAM_CURATED_UPSERTS = workflows_sql.REFRESH_FAITHFUL_TABLE

STREAM_LATEST_BY_KEY = building_blocks_sql.LAST_RECORD_PER_KEY


def _select_campaign_metrics(delivery_no: int, cutoff: str) -> str:
    def select_snapshot(base_table: str, writes_table: str, keys: str) -> str:
        versions = f"(FROM {writes_table} WHERE received_at < TIMESTAMP '{cutoff}' UNION ALL BY NAME FROM {base_table})"
        return latest(versions, keys, "arrival_no DESC NULLS LAST")

    progress = select_snapshot(
        "user_campaign", "progress_writes", "user_id, created_at"
    )
    campaigns = select_snapshot("campaign_info", "campaign_writes", "campaign_id")
    return f"""
SELECT {delivery_no} AS delivery_no, table_name, campaign_id, count(*) AS row_count,
       coalesce(sum(reward), 0)::BIGINT AS reward_sum, max(updated_at) AS last_updated_at,
       max(deadline) AS last_deadline
FROM (SELECT 'curated' AS table_name, campaign_id, updated_at, reward_earned AS reward, task_deadline AS deadline
      FROM {task_rows(progress, campaigns)}
      UNION ALL SELECT 'user_campaign', campaign_id, updated_at,
                       list_sum([e.reward_earned FOR e IN progress_details]), NULL FROM {progress}
      UNION ALL SELECT 'campaign_info', campaign_id, updated_at, list_sum([e.reward_amount FOR e IN campaign_tasks]),
                       list_max([e.task_deadline FOR e IN campaign_tasks]) FROM {campaigns})
GROUP BY table_name, campaign_id"""


STREAM_FEED_TO_CATALOG = WITH_FEED + " UNION ALL ".join(
    _select_campaign_metrics(delivery_no, cutoff)
    for delivery_no, cutoff in enumerate(
        ["2025-08-01", "2025-08-02", "infinity"], start=1
    )
)

STREAM_ATTACH_DEADLINES = f"{WITH_FEED}\nSELECT arrival_no, {CURATED_COLUMNS} FROM {task_rows('progress_writes')}"

STREAM_DROP_REDELIVERIES = f"""{WITH_RECORDS}
SELECT source_table, seq, arrival_no, event_name, user_id, campaign_id, changed_at
FROM {latest("records", "source_table, seq", "arrival_no")} WHERE source_table IS NOT NULL"""

STREAM_LATE_RECORD_SPLIT = f"""{WITH_RECORDS}
SELECT *, {seconds("changed_at", "high_mark")} AS seconds_behind
FROM (SELECT arrival_no, seq, changed_at,
             max(changed_at) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
             FROM records)
WHERE changed_at < high_mark - INTERVAL 3600 SECONDS"""

STREAM_HOURLY_FEED_HEALTH = f"""{WITH_RECORDS}
SELECT date_trunc('hour', changed_at) AS hour_start, source_table, count(*) AS record_count,
       count(*) FILTER (event_name = 'INSERT') AS insert_count, count(*) FILTER (event_name = 'MODIFY') AS modify_count,
       count(*) FILTER (event_name = 'REMOVE') AS remove_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 60 SECONDS) AS delayed_count,
       max({seconds("changed_at", "received_at")}) AS max_delay_seconds
FROM records GROUP BY ALL"""

STREAM_CAMPAIGN_REWARD_TOTALS = f"""{WITH_FEED}
SELECT campaign_id, count(*) AS item_count,
       count(*) FILTER (user_campaign_progress_state IN ('COMPLETED', 'CLAIMED')) AS completed_count,
       coalesce(sum(total_task_rewards_earned), 0)::BIGINT AS reward_total
FROM {merge_changes("progress_items", "progress_changes", "user_id, campaign_id")} GROUP BY campaign_id"""

STREAM_USER_SESSIONS = f"""{WITH_FEED},
gaps AS (SELECT *, changed_at > lag(changed_at)
    OVER (PARTITION BY user_id ORDER BY changed_at, seq) + INTERVAL 30 MINUTES AS opens
         FROM {latest("progress_writes", "seq", "arrival_no")}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY changed_at, seq) AS session_no
    FROM gaps)
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS write_count,
       count(DISTINCT campaign_id) AS campaign_count
FROM numbered GROUP BY user_id, session_no"""

STREAM_STALLED_ITEMS = f"""{WITH_FEED}
SELECT seq, user_id, campaign_id, changed_at AS stalled_since,
       lead(changed_at) OVER (PARTITION BY user_id, campaign_id ORDER BY seq) AS resumed_at
FROM progress_changes
QUALIFY user_campaign_progress_state = 'INPROGRESS'
    AND coalesce(resumed_at, max(changed_at) OVER ()) > changed_at + INTERVAL 7 DAYS"""

STREAM_TASK_REVIEW_TIMES = f"""{WITH_FEED},
sightings AS (
    SELECT user_id, campaign_id, task_id, user_campaign_task_progress_state AS state, seq, arrival_no, changed_at
    FROM {explode_list("progress_writes", "progress_details")}
    QUALIFY pos = max(pos) OVER (PARTITION BY arrival_no, task_id)),
pending AS {latest("(FROM sightings WHERE state = 'PENDING')", "user_id, campaign_id, task_id", "seq, arrival_no")}
SELECT p.user_id, p.campaign_id, p.task_id, p.changed_at AS pending_at, v.state AS verdict,
       {seconds("p.changed_at", "v.changed_at")} AS review_seconds
FROM pending p LEFT JOIN sightings v
ON v.user_id = p.user_id AND v.campaign_id = p.campaign_id AND v.task_id = p.task_id
    AND v.state IN ('VALIDATED', 'FAILED')
   AND v.seq > p.seq AND v.changed_at <= p.changed_at + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.campaign_id, p.task_id ORDER BY v.seq, v.arrival_no) = 1"""
