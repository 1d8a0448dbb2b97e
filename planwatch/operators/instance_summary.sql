-- One restart-aware row per plan instance at the report clock.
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
)
SELECT * FROM s
