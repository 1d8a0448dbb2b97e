-- Hours-and-minutes labels of working time and of the plan mean.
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
pb AS (
    SELECT plan_name, context,
           CAST(sum(total_s) AS BIGINT) AS total_sum,
           count(DISTINCT instance_id) AS instances,
           CAST(sum(total_s) AS DOUBLE) / count(DISTINCT instance_id) AS mean_s
    FROM a
    WHERE status = 'D'
    GROUP BY plan_name, context
)
SELECT s.instance_id, s.elapsed_s, pb.mean_s, (CAST(floor(CAST(ceil((s.elapsed_s) / 60.0) AS BIGINT) / 60.0) AS BIGINT) || 'hh : ' || (((CAST(ceil((s.elapsed_s) / 60.0) AS BIGINT) % 60) + 60) % 60) || 'mi') AS elapsed_label, (CAST(floor(CAST(ceil((pb.mean_s) / 60.0) AS BIGINT) / 60.0) AS BIGINT) || 'hh : ' || (((CAST(ceil((pb.mean_s) / 60.0) AS BIGINT) % 60) + 60) % 60) || 'mi') AS baseline_label
FROM s LEFT JOIN pb ON pb.plan_name = s.plan_name AND pb.context = s.context
