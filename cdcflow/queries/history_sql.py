"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.history`."""

from cdcflow.queries.common_sql import (
    CAMPAIGN_OBJECT_KEY,
    CURATED_COLUMNS,
    PROGRESS_COLUMNS,
    PROGRESS_OBJECT_KEY,
    TASK_PROGRESS_COLUMNS,
    WITH_FEED,
    deduplicate_campaign_tasks,
    merge_changes,
    seconds,
    task_rows,
    explode_list,
)

_ITEM_WINDOW = "PARTITION BY user_id, campaign_id ORDER BY seq NULLS FIRST"
_PROGRESS_TIMELINE = "(FROM progress_changes UNION ALL BY NAME SELECT *, false AS deleted FROM progress_items)"
_CAMPAIGN_TIMELINE = "(FROM campaign_changes UNION ALL BY NAME SELECT *, false AS deleted FROM campaign_info)"

LATEST_PROGRESS_BY_KEY = f"""{WITH_FEED}
SELECT {PROGRESS_COLUMNS}, seq, len(progress_details)::INTEGER AS task_count,
       count(DISTINCT seq) OVER (PARTITION BY user_id, campaign_id) AS version_count
FROM progress_writes QUALIFY row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY seq DESC, arrival_no) = 1"""

MERGE_CHANGES_WITH_DELETES = f"""{WITH_FEED}
SELECT {PROGRESS_COLUMNS}, seq, pos, {TASK_PROGRESS_COLUMNS}
FROM {explode_list(merge_changes("progress_items", "progress_changes", "user_id, campaign_id"), "progress_details", outer=True)}"""

_BEFORE_AUGUST_FILTER = "WHERE changed_at < TIMESTAMP '2025-08-01'"

TASK_PROGRESS_AS_OF = f"""{WITH_FEED},
progress AS {merge_changes("progress_items", f"(FROM progress_changes {_BEFORE_AUGUST_FILTER})", "user_id, campaign_id")},
campaigns AS {merge_changes("campaign_info", f"(FROM campaign_changes {_BEFORE_AUGUST_FILTER})", "campaign_id")}
SELECT {CURATED_COLUMNS} FROM {task_rows("progress", "campaigns")}"""

PROGRESS_VERSION_HISTORY = f"""{WITH_FEED}
SELECT user_id, campaign_id, (count(*) FILTER (NOT deleted) OVER item)::INTEGER AS version_no, seq,
       user_campaign_progress_state AS state,
       total_task_rewards_earned, changed_at AS valid_from, lead(changed_at) OVER item AS valid_to,
       lead(if(deleted, 'delete', 'write')) OVER item AS ended_by
FROM progress_changes WINDOW item AS ({_ITEM_WINDOW}) QUALIFY NOT deleted"""

DAILY_STATE_SNAPSHOTS = f"""{WITH_FEED},
days AS (SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE
    AS snapshot_day FROM progress_changes),
versions AS (SELECT user_id, campaign_id, seq, changed_at, deleted, user_campaign_progress_state AS state,
    total_task_rewards_earned AS reward
             FROM {_PROGRESS_TIMELINE}),
states AS (
    SELECT * FROM days JOIN versions ON coalesce(changed_at::DATE, DATE '0001-01-01') <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, user_id, campaign_id ORDER BY seq DESC NULLS LAST) = 1)
SELECT snapshot_day, campaign_id, state, count(*) AS item_count, coalesce(sum(reward), 0)::BIGINT AS reward_total
FROM states WHERE NOT deleted GROUP BY ALL"""

TASK_DEADLINE_AS_OF_CHANGE = f"""{WITH_FEED},
dated AS (
    SELECT p.seq, p.user_id, p.campaign_id, p.progress_details,
           (SELECT max(c.seq) FROM campaign_changes c
               WHERE c.campaign_id = p.campaign_id AND c.changed_at <= p.changed_at) AS campaign_seq
    FROM progress_changes p WHERE NOT p.deleted)
SELECT t.seq, t.pos, t.user_id, t.campaign_id, t.task_id, t.campaign_seq, o.task_deadline, o.reward_amount
FROM {explode_list("dated", "progress_details")} t
LEFT JOIN {deduplicate_campaign_tasks(_CAMPAIGN_TIMELINE, "campaign_id, seq")} o
ON o.campaign_id = t.campaign_id AND o.task_id = t.task_id AND o.seq IS NOT DISTINCT FROM t.campaign_seq"""


def _build_task_diff_ctes(
    timeline: str, keys: str, list_column: str, dedup_agg: str
) -> str:
    def select_tasks(version: str) -> str:
        return f"""(SELECT seq, {keys}, e.task_id, e AS {version}
        FROM (SELECT seq, {keys}, unnest({version}_list) AS e, unnest(range(len({version}_list))) AS pos FROM lists)
        WHERE e.task_id IS NOT NULL QUALIFY pos = {dedup_agg}(pos) OVER (PARTITION BY seq, e.task_id))"""

    return f"""lists AS (
    SELECT seq, {keys}, {list_column} AS later_list,
           lag({list_column}) OVER (PARTITION BY {keys} ORDER BY seq NULLS FIRST) AS earlier_list
    FROM {timeline} QUALIFY seq IS NOT NULL AND NOT deleted),
differences AS (
    SELECT *, CASE WHEN earlier IS NULL THEN 'ADDED' WHEN later IS NULL THEN 'DROPPED' ELSE 'CHANGED' END AS change_kind
    FROM {select_tasks("earlier")} FULL JOIN {select_tasks("later")} USING (seq, {keys}, task_id)
    WHERE earlier IS DISTINCT FROM later)"""


TASK_CHANGE_EVENTS = f"""{WITH_FEED},
{_build_task_diff_ctes(_PROGRESS_TIMELINE, "user_id, campaign_id", "progress_details", "max")}
SELECT seq, task_id, user_id, campaign_id, change_kind,
       earlier.user_campaign_task_progress_state AS old_state, later.user_campaign_task_progress_state AS new_state,
       earlier.reward_earned AS old_reward, later.reward_earned AS new_reward
FROM differences"""

CAMPAIGN_TASK_REVISIONS = f"""{WITH_FEED},
{_build_task_diff_ctes(_CAMPAIGN_TIMELINE, "campaign_id", "campaign_tasks", "min")}
SELECT seq, task_id, campaign_id, change_kind, earlier.reward_amount AS old_amount, later.reward_amount AS new_amount,
       earlier.task_deadline AS old_deadline, later.task_deadline AS new_deadline, coalesce(users, 0) AS users_affected
FROM differences
LEFT JOIN (SELECT campaign_id, task_id, count(DISTINCT user_id) AS users
    FROM {explode_list("progress_items", "progress_details")} GROUP BY ALL)
USING (campaign_id, task_id)"""

FEED_SEQUENCE_ANOMALIES = f"""{WITH_FEED}
SELECT seq, user_id, campaign_id, lower(event_name) || if(was_live, '_on_live', '_on_absent') AS anomaly, previous_seq
FROM (SELECT *, coalesce(lag(NOT deleted) OVER item, false) AS was_live, lag(seq) OVER item AS previous_seq
      FROM {_PROGRESS_TIMELINE} WINDOW item AS ({_ITEM_WINDOW}))
WHERE was_live = (event_name = 'INSERT')"""

PROGRESS_STATE_TRANSITIONS = f"""{WITH_FEED},
stays AS (
    SELECT * FROM (SELECT *, if(deleted, '(deleted)', user_campaign_progress_state) AS to_state FROM progress_changes)
    QUALIFY to_state IS DISTINCT FROM lag(to_state) OVER ({_ITEM_WINDOW})),
moves AS (SELECT *, lag(to_state) OVER item AS from_state, lag(changed_at) OVER item AS since FROM stays
    WINDOW item AS ({_ITEM_WINDOW}))
SELECT from_state, to_state, count(*) AS transition_count, count(DISTINCT campaign_id) AS campaign_count,
       avg({seconds("since", "changed_at")}) AS mean_seconds, max({seconds("since", "changed_at")}) AS max_seconds
FROM moves WHERE from_state IS NOT NULL GROUP BY ALL"""

USER_REWARD_LEDGER = f"""{WITH_FEED},
moves AS (
    SELECT seq, user_id, campaign_id, changed_at, worth - coalesce(lag(worth) OVER ({_ITEM_WINDOW}), 0) AS amount
    FROM (SELECT *, coalesce(total_task_rewards_earned, 0)::BIGINT AS worth FROM {_PROGRESS_TIMELINE}))
SELECT *, (sum(amount) OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST))::BIGINT AS balance
FROM moves QUALIFY seq IS NOT NULL AND amount <> 0"""

OBJECT_KEY_COLLISIONS = f"""{WITH_FEED}
SELECT object_key, item_count, write_count, winner AS winner_campaign_id,
       coalesce(array_to_string(list_sort(list_filter(campaigns, lambda c: c <> winner)), ','), '') AS lost_campaign_ids
FROM (SELECT {PROGRESS_OBJECT_KEY} AS object_key, count(DISTINCT (user_id, campaign_id)) AS item_count,
    count(*) AS write_count,
             arg_max(campaign_id, arrival_no) AS winner, list(DISTINCT campaign_id) AS campaigns
      FROM progress_writes GROUP BY ALL)
WHERE item_count > 1"""

OUT_OF_ORDER_OVERWRITES = f"""{WITH_FEED},
landings AS (SELECT {PROGRESS_OBJECT_KEY} AS object_key, arrival_no, seq FROM progress_writes
             UNION ALL SELECT {CAMPAIGN_OBJECT_KEY}, arrival_no, seq FROM campaign_writes),
landed AS (SELECT object_key, max(arrival_no) AS landed_arrival_no, arg_max(seq, arrival_no) AS landed_seq FROM landings
    GROUP BY ALL)
SELECT object_key, landed_arrival_no, landed_seq, max(seq) AS newest_seq,
       count(DISTINCT seq) FILTER (seq > landed_seq) AS versions_behind,
       bool_or(seq = landed_seq AND arrival_no < landed_arrival_no) AS redelivered
FROM landings JOIN landed USING (object_key) GROUP BY object_key, landed_arrival_no, landed_seq
HAVING max(seq) > landed_seq"""
