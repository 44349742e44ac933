"""DuckDB reference SQL defining the expected results of :mod:`cdcflow.queries.reports`."""

from cdcflow.queries.common_sql import (
    CURATED_COLUMNS,
    PROGRESS_COLUMNS,
    changed_columns,
    deduplicate_campaign_tasks,
    month,
    seconds,
    task_rows,
    explode_list,
    try_parse_timestamp,
)

_TASK_STATE_COLUMN = "user_campaign_task_progress_state"
_VALIDATED_TASKS = (
    f"(SELECT * FROM {task_rows()} WHERE {_TASK_STATE_COLUMN} = 'VALIDATED')"
)

RECONCILE_RAW_ZONE = f"""
SELECT * FROM (
    SELECT user_id, campaign_id,
           CASE WHEN count(b.user_id) = 0 THEN 'missing' WHEN count(a.user_id) = 0 THEN 'leftover'
               WHEN count(b.user_id) > 1 THEN 'duplicated'
                WHEN max({changed_columns(f"{PROGRESS_COLUMNS}, progress_details")}) <> '' THEN 'differs' END AS finding,
           count(b.user_id) AS raw_rows, max(a.updated_at) AS source_updated_at, max(b.updated_at) AS raw_updated_at
    FROM progress_items a FULL JOIN user_campaign b USING (user_id, campaign_id) GROUP BY 1, 2)
WHERE finding IS NOT NULL"""

REWARD_TOTAL_MISMATCHES = """
SELECT *, stated_total - task_sum AS difference FROM (
    SELECT user_id, created_at, campaign_id, total_task_rewards_earned AS stated_total,
           coalesce(list_sum(list_transform(progress_details, lambda e: e.reward_earned)), 0)::BIGINT AS task_sum
    FROM user_campaign)
WHERE stated_total IS DISTINCT FROM task_sum"""

TASK_RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT user_id, campaign_id, created_at, task_id,
           greatest(coalesce(reward_earned::BIGINT - reward_amount, 0), 0) AS excess_reward,
           greatest(coalesce({seconds(try_parse_timestamp("task_deadline"), try_parse_timestamp("validated_at"))}, 0), 0) AS seconds_late
    FROM {_VALIDATED_TASKS})
WHERE excess_reward > 0 OR seconds_late > 0"""

CAMPAIGN_DEFINITION_CHECKS = f"""
WITH tasks AS {explode_list("campaign_info", "campaign_tasks")},
times AS (SELECT campaign_id, unnest([reward_claim_deadline, ends_at_timestamp, created_at, updated_at]) AS moment
    FROM campaign_info
          UNION ALL SELECT campaign_id, task_deadline FROM tasks)
SELECT campaign_id, problem, count(*)::INTEGER AS occurrences FROM (
    SELECT campaign_id, 'no_tasks' AS problem FROM campaign_info WHERE coalesce(len(campaign_tasks), 0) = 0
    UNION ALL SELECT campaign_id, 'missing_task_id' FROM tasks WHERE coalesce(task_id, '') = ''
    UNION ALL SELECT campaign_id, 'repeated_task' FROM tasks WHERE task_id IS NOT NULL GROUP BY campaign_id, task_id
    HAVING count(*) > 1
    UNION ALL SELECT campaign_id, 'bad_time' FROM times WHERE {try_parse_timestamp("moment")} IS NULL
    UNION ALL SELECT campaign_id, 'deadline_after_end' FROM tasks
    WHERE {try_parse_timestamp("task_deadline")} > {try_parse_timestamp("ends_at_timestamp")}
    UNION ALL SELECT campaign_id, 'claim_before_end' FROM campaign_info
              WHERE {try_parse_timestamp("reward_claim_deadline")} < {try_parse_timestamp("ends_at_timestamp")})
GROUP BY ALL"""

CURATED_COLUMN_PROFILE = f"WITH curated AS {task_rows()}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(*) FILTER ({c}::VARCHAR = '') AS empty_count, count(DISTINCT {c}) AS distinct_count,
       min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value, max(length({c}::VARCHAR))::INTEGER AS max_length
       FROM curated"""
    for c in CURATED_COLUMNS.split(", ")
)

CAMPAIGN_SCORECARD = f"""
SELECT *, completed_users / nullif(user_count, 0) AS completion_rate FROM (
    SELECT campaign_id, title, count(DISTINCT user_id) AS user_count,
           count(DISTINCT user_id) FILTER (user_campaign_progress_state IN ('COMPLETED', 'CLAIMED')) AS completed_users,
           count(*) FILTER ({_TASK_STATE_COLUMN} = 'VALIDATED') AS validated_rows,
           count(*) FILTER ({_TASK_STATE_COLUMN} = 'FAILED') AS failed_rows,
           coalesce(sum(reward_earned) FILTER ({_TASK_STATE_COLUMN} = 'VALIDATED'), 0)::BIGINT AS reward_paid
    FROM campaign_info LEFT JOIN {task_rows()} USING (campaign_id) GROUP BY campaign_id, title)"""

CAMPAIGN_TASK_FUNNEL = f"""
WITH steps AS (SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY pos)::INTEGER AS step_no,
    task_id
               FROM {deduplicate_campaign_tasks("campaign_info")}),
tries AS (SELECT campaign_id, user_id, step_no, coalesce(bool_or({_TASK_STATE_COLUMN} = 'VALIDATED'), false) AS passed
          FROM {explode_list("user_campaign", "progress_details")} JOIN steps USING (campaign_id, task_id) GROUP BY ALL),
progress AS (SELECT *, count(*) FILTER (passed) OVER (PARTITION BY campaign_id, user_id ORDER BY step_no)
    AS passed_so_far FROM tries)
SELECT campaign_id, step_no, task_id, count(user_id) AS tried_users, count(*) FILTER (passed) AS validated_users,
       count(*) FILTER (passed_so_far = step_no) AS through_users
FROM steps LEFT JOIN progress USING (campaign_id, step_no) GROUP BY ALL"""

REWARD_ROLLUP = f"""
SELECT (grouping(created_month) + grouping(campaign_id) + grouping(task_id))::INTEGER AS rollup_level, created_month,
       campaign_id, task_id,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(reward_earned), 0)::BIGINT AS reward_sum
FROM (SELECT *, {month("created_at")} AS created_month FROM {_VALIDATED_TASKS})
GROUP BY ROLLUP (created_month, campaign_id, task_id)"""

TOP_EARNERS_PER_CAMPAIGN = f"""
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY reward_sum DESC, user_id)::INTEGER AS place,
       user_id, reward_sum, validated_tasks
FROM (SELECT campaign_id, user_id, coalesce(sum(reward_earned), 0)::BIGINT AS reward_sum,
    count(DISTINCT task_id) AS validated_tasks
      FROM {_VALIDATED_TASKS} GROUP BY ALL)
QUALIFY place <= 10"""

FAILURE_REASON_RANKING = rf"""
SELECT *, failure_count / sum(failure_count) OVER (PARTITION BY task_id) AS share,
       rank() OVER (PARTITION BY task_id ORDER BY failure_count DESC)::INTEGER AS reason_rank
FROM (SELECT task_id, trim(regexp_replace(lower(coalesce(validation_failure_reason, '')), '[ \t\r\n]+', ' ', 'g'), ' ')
    AS reason,
             count(*) AS failure_count, count(DISTINCT campaign_id) AS campaign_count
      FROM {task_rows()} WHERE {_TASK_STATE_COLUMN} = 'FAILED' GROUP BY ALL)"""

DAILY_VALIDATION_TREND = f"""
SELECT *, (sum(validations) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS validations_7d,
       (sum(reward_sum) OVER days)::BIGINT AS reward_to_date
FROM (SELECT campaign_id, {try_parse_timestamp("validated_at")}::DATE AS validated_day, count(*) AS validations,
             coalesce(sum(reward_earned), 0)::BIGINT AS reward_sum
      FROM {_VALIDATED_TASKS} WHERE validated_day IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY campaign_id ORDER BY validated_day)"""

OPEN_TASKS_DUE_SOON = f"""
SELECT user_id, campaign_id, task_id, task_deadline, reward_amount, coalesce(tries, 0)::INTEGER AS attempts
FROM progress_items JOIN {deduplicate_campaign_tasks("campaign_info")} USING (campaign_id)
LEFT JOIN (SELECT user_id, campaign_id, task_id, count(*) AS tries, bool_or({_TASK_STATE_COLUMN} = 'VALIDATED') AS passed
           FROM {explode_list("progress_items", "progress_details")} GROUP BY ALL) USING (user_id, campaign_id, task_id)
WHERE user_campaign_progress_state = 'INPROGRESS' AND passed IS NOT TRUE
  AND {try_parse_timestamp("task_deadline")} >= TIMESTAMP '2025-07-01'
      AND {try_parse_timestamp("task_deadline")} < TIMESTAMP '2025-07-08'"""

VALIDATION_TIME_PERCENTILES = f"""
SELECT task_id, count(*) AS row_count, avg(duration) AS mean_seconds,
       {", ".join(f"list_sort(list(duration))[(count(*) * {p} + 99) // 100] AS p{p}_seconds" for p in (50, 90, 99))}
FROM (SELECT task_id, {seconds(try_parse_timestamp("created_at"), try_parse_timestamp("validated_at"))} AS duration FROM {_VALIDATED_TASKS})
WHERE duration IS NOT NULL GROUP BY task_id"""

USER_COHORT_RETENTION = f"""
WITH cohorts AS (SELECT user_id, date_trunc('week', min({try_parse_timestamp("created_at")}))::DATE AS cohort_week
    FROM user_campaign GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week),
activity AS (SELECT DISTINCT user_id, date_trunc('week', {try_parse_timestamp("validated_at")})::DATE AS active_week
             FROM {explode_list("user_campaign", "progress_details")})
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS week_no, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM activity JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) WHERE active_week >= cohort_week
GROUP BY 1, 2, 3"""
