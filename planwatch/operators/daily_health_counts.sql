-- Health classes per context and day of first start.
WITH
r AS (SELECT DISTINCT * FROM runs),
a AS (
    SELECT r.*,
           min(started_at) OVER (PARTITION BY instance_id) AS first_started_at,
           max(attempt) OVER (PARTITION BY instance_id) AS last_attempt,
           sum(duration_s) OVER (PARTITION BY instance_id) AS total_s
    FROM r
),
s AS (
    SELECT instance_id, context, plan_name, status, first_started_at,
           started_at AS latest_started_at,
           CASE WHEN trim(status) = 'R' THEN NULL ELSE ended_at END AS ended_at,
           last_attempt,
           CAST(total_s AS BIGINT) AS total_s,
           CAST(CASE
                    WHEN trim(status) = 'R' AND last_attempt = 1
                        THEN date_diff('second', first_started_at, TIMESTAMP '2025-12-01 06:00:00')
                    WHEN trim(status) = 'R'
                        THEN total_s + date_diff('second', started_at, TIMESTAMP '2025-12-01 06:00:00')
                    ELSE total_s
                END AS BIGINT) AS elapsed_s,
           NULLIF(error_message, '') AS error_message
    FROM a
    WHERE attempt = last_attempt
),
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
),
lf AS (
    SELECT instance_id, max(began_at) AS last_failure_at, count(DISTINCT session_id) AS failed_sessions
    FROM ss
    WHERE session_status = 'E'
    GROUP BY instance_id
),
pb AS (
    SELECT plan_name, context,
           CAST(sum(total_s) AS BIGINT) AS total_sum,
           count(DISTINCT instance_id) AS instances,
           CAST(sum(total_s) AS DOUBLE) / count(DISTINCT instance_id) AS mean_s
    FROM a
    WHERE status = 'D'
    GROUP BY plan_name, context
),
hh AS (
    SELECT s.instance_id, s.plan_name, s.context, s.first_started_at,
           CASE WHEN trim(s.status) = 'R' AND lf.last_failure_at >= s.latest_started_at THEN 'ERROR' ELSE CASE WHEN trim(s.status) = 'D' THEN 'Done' WHEN trim(s.status) = 'E' THEN 'ERROR' WHEN trim(s.status) = 'R' THEN 'Running' WHEN trim(s.status) = 'W' THEN 'Waiting' WHEN trim(s.status) = 'M' THEN 'Warning' ELSE s.status END END AS status_label,
           s.elapsed_s,
           CAST(round(pb.mean_s) AS BIGINT) AS baseline_s
    FROM s
    LEFT JOIN lf ON lf.instance_id = s.instance_id
    LEFT JOIN pb ON pb.plan_name = s.plan_name AND pb.context = s.context
    WHERE s.first_started_at <= TIMESTAMP '2025-12-01 06:00:00'
),
hc AS (
    SELECT hh.*, CASE WHEN upper(trim(status_label)) = 'DONE' AND elapsed_s < baseline_s + 1000 THEN 'done_ok' WHEN upper(trim(status_label)) = 'DONE' AND elapsed_s >= baseline_s + 1000 THEN 'done_late' WHEN upper(trim(status_label)) = 'RUNNING' AND elapsed_s < baseline_s + 1000 THEN 'running_ok' WHEN upper(trim(status_label)) = 'RUNNING' AND elapsed_s >= baseline_s + 1000 THEN 'running_late' WHEN upper(trim(status_label)) = 'ERROR' THEN 'error' ELSE 'other' END AS health FROM hh
)
SELECT context, CAST(first_started_at AS DATE) AS day, count(*) AS instances,
       count(*) FILTER (WHERE health = 'done_ok') AS done_ok,
       count(*) FILTER (WHERE health = 'done_late') AS done_late,
       count(*) FILTER (WHERE health = 'running_ok') AS running_ok,
       count(*) FILTER (WHERE health = 'running_late') AS running_late,
       count(*) FILTER (WHERE health = 'error') AS error,
       count(*) FILTER (WHERE health = 'other') AS other,
       CAST(count(*) FILTER (WHERE health IN ('done_late', 'running_late')) AS DOUBLE) / count(*) AS late_share
FROM hc
GROUP BY context, CAST(first_started_at AS DATE)
