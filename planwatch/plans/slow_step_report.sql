-- The step report restricted to steps slower than usual.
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
hist AS (
    SELECT session_name, context, sum(duration_s) AS hist_sum, count(duration_s) AS hist_n
    FROM (SELECT DISTINCT * FROM sessions) x
    WHERE status = 'D' AND context IS NOT NULL
    GROUP BY session_name, context
),
sb_pairs AS (
    SELECT l.instance_id, l.session_name, l.session_status, h.hist_sum, h.hist_n
    FROM ss l
    JOIN hist h ON h.session_name = l.session_name AND h.context = l.context
    WHERE l.session_status IN ('D', 'R')
),
sb AS (
    SELECT instance_id, session_name, session_status,
           CAST(sum(hist_sum) AS DOUBLE) / NULLIF(sum(hist_n), 0) AS mean_s,
           CAST(round(CAST(sum(hist_sum) AS DOUBLE) / NULLIF(sum(hist_n), 0) / 60.0) AS BIGINT) AS baseline_min
    FROM sb_pairs
    GROUP BY instance_id, session_name, session_status
),
sm AS (
    SELECT DISTINCT instance_id, step_id, session_name, duration_s,
           CAST(round(duration_s / 60.0) AS BIGINT) AS step_min
    FROM ss
    WHERE session_status = 'D'
),
ist AS (
    SELECT i.instance_id, i.plan_id, i.plan_name, st.step_id, st.step_name, st.step_type
    FROM instances i
    LEFT JOIN steps st ON st.instance_id = i.instance_id
),
sr AS (
    SELECT DISTINCT s.instance_id, ist.plan_id, ist.step_id, s.context, s.plan_name,
           strftime(s.first_started_at, '%d-%m-%Y %H:%M') AS plan_start,
           strftime(s.ended_at, '%d-%m-%Y %H:%M') AS plan_end,
           ist.step_type, s.status,
           strftime(d1.began_at, '%d-%m-%Y %H:%M') AS step_start,
           ist.step_name, sb.session_status AS baseline_status, d1.duration_s,
           sm.step_min, sb.baseline_min,
           date_trunc('minute', d1.began_at) AS step_start_minute
    FROM s
    JOIN ist ON ist.instance_id = s.instance_id
    JOIN ss d1 ON d1.instance_id = ist.instance_id AND d1.step_id = ist.step_id
    LEFT JOIN sm ON sm.instance_id = ist.instance_id AND sm.step_id = ist.step_id
    JOIN sb ON sb.instance_id = s.instance_id AND sb.session_name = ist.step_name
    WHERE d1.duration_s IS NOT NULL AND s.first_started_at >= TIMESTAMP '2025-11-30 00:00:00' AND s.first_started_at < TIMESTAMP '2025-12-01 00:00:00'
)
SELECT context, plan_name, plan_start, plan_end, step_start, step_name, step_min, baseline_min
FROM sr WHERE step_min > baseline_min
ORDER BY step_start_minute NULLS LAST, step_id
