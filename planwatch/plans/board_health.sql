-- Health class and colour of each board row.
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
rs AS (
    SELECT instance_id,
           string_agg(session_name, '; ' ORDER BY session_name) AS running_sessions,
           CAST(ceil(date_diff('second', min(updated_at), TIMESTAMP '2025-12-01 06:00:00') / 60.0) AS BIGINT) AS running_age_min
    FROM ss
    WHERE step_status = 'R' AND session_status = 'R'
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
hist AS (
    SELECT session_name, context, sum(duration_s) AS hist_sum, count(duration_s) AS hist_n
    FROM (SELECT DISTINCT * FROM sessions) x
    WHERE status = 'D' AND context IS NOT NULL
    GROUP BY session_name, context
),
re_pairs AS (
    SELECT l.instance_id, l.session_name, h.hist_sum, h.hist_n
    FROM ss l
    JOIN hist h ON h.session_name = l.session_name AND h.context = l.context
    WHERE l.session_status = 'R'
),
re_means AS (
    SELECT instance_id, session_name,
           CAST(sum(hist_sum) AS DOUBLE) / NULLIF(sum(hist_n), 0) AS mean_s
    FROM re_pairs
    GROUP BY instance_id, session_name
),
re AS (
    SELECT instance_id, session_name, mean_s, CAST(round(mean_s / 60.0) AS BIGINT) AS expected_min
    FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY mean_s DESC NULLS FIRST, session_name ASC) AS rk
        FROM re_means
    ) t
    WHERE rk = 1
),
b AS (
    SELECT s.instance_id, s.context, s.plan_name, s.first_started_at, s.ended_at,
           CASE WHEN trim(s.status) = 'R' AND lf.last_failure_at >= s.latest_started_at THEN 'ERROR' ELSE CASE WHEN trim(s.status) = 'D' THEN 'Done' WHEN trim(s.status) = 'E' THEN 'ERROR' WHEN trim(s.status) = 'R' THEN 'Running' WHEN trim(s.status) = 'W' THEN 'Waiting' WHEN trim(s.status) = 'M' THEN 'Warning' ELSE s.status END END AS status_label,
           s.last_attempt, s.elapsed_s,
           CAST(round(pb.mean_s) AS BIGINT) AS baseline_s,
           (CAST(floor(CAST(ceil((s.elapsed_s) / 60.0) AS BIGINT) / 60.0) AS BIGINT) || 'hh : ' || (((CAST(ceil((s.elapsed_s) / 60.0) AS BIGINT) % 60) + 60) % 60) || 'mi') AS elapsed_label,
           (CAST(floor(CAST(ceil((pb.mean_s) / 60.0) AS BIGINT) / 60.0) AS BIGINT) || 'hh : ' || (((CAST(ceil((pb.mean_s) / 60.0) AS BIGINT) % 60) + 60) % 60) || 'mi') AS baseline_label,
           CASE WHEN trim(s.status) = 'E' THEN NULL ELSE rs.running_sessions END AS running_sessions,
           CASE WHEN trim(s.status) = 'E' THEN NULL ELSE rs.running_age_min || ' mi' END AS running_age,
           re.expected_min || ' mi' AS running_expected,
           s.error_message
    FROM s
    LEFT JOIN rs ON rs.instance_id = s.instance_id
    LEFT JOIN lf ON lf.instance_id = s.instance_id
    LEFT JOIN re ON re.instance_id = s.instance_id
    LEFT JOIN pb ON pb.plan_name = s.plan_name AND pb.context = s.context
    WHERE s.first_started_at >= TIMESTAMP '2025-11-30 23:00:00'
)
SELECT instance_id, context, plan_name, status_label, elapsed_s, baseline_s, health, CASE health WHEN 'done_ok' THEN '#66FF66' WHEN 'done_late' THEN '#FFFF55' WHEN 'running_ok' THEN '#99FF99' WHEN 'running_late' THEN '#FFFF77' WHEN 'error' THEN '#FC9191' ELSE '#66FFFF' END AS color
FROM (SELECT b.*, CASE WHEN upper(trim(status_label)) = 'DONE' AND elapsed_s < baseline_s + 1000 THEN 'done_ok' WHEN upper(trim(status_label)) = 'DONE' AND elapsed_s >= baseline_s + 1000 THEN 'done_late' WHEN upper(trim(status_label)) = 'RUNNING' AND elapsed_s < baseline_s + 1000 THEN 'running_ok' WHEN upper(trim(status_label)) = 'RUNNING' AND elapsed_s >= baseline_s + 1000 THEN 'running_late' WHEN upper(trim(status_label)) = 'ERROR' THEN 'error' ELSE 'other' END AS health FROM b) t
