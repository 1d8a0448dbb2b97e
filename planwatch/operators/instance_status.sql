-- Readable status per instance, escalated for failed parallel branches.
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
)
SELECT s.instance_id, s.status, s.latest_started_at, lf.last_failure_at,
       CASE WHEN trim(s.status) = 'R' AND lf.last_failure_at >= s.latest_started_at THEN 'ERROR' ELSE CASE WHEN trim(s.status) = 'D' THEN 'Done' WHEN trim(s.status) = 'E' THEN 'ERROR' WHEN trim(s.status) = 'R' THEN 'Running' WHEN trim(s.status) = 'W' THEN 'Waiting' WHEN trim(s.status) = 'M' THEN 'Warning' ELSE s.status END END AS status_label,
       coalesce(trim(s.status) = 'R' AND lf.last_failure_at >= s.latest_started_at, false) AS escalated
FROM s LEFT JOIN lf ON lf.instance_id = s.instance_id
