-- Active sessions and busy seconds per context and clock hour.
WITH
x AS (
    SELECT context, began_at AS t0,
           CASE WHEN duration_s IS NOT NULL THEN began_at + to_seconds(duration_s)
                WHEN status = 'R' THEN TIMESTAMP '2025-12-01 06:00:00' END AS t1
    FROM (SELECT DISTINCT * FROM sessions) q
    WHERE began_at IS NOT NULL
),
h AS (
    SELECT context, t0, t1, unnest(generate_series(date_trunc('hour', t0), t1 - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour
    FROM x WHERE t1 > t0
)
SELECT context, hour, count(*) AS active_sessions,
       CAST(sum(date_diff('second', greatest(t0, hour), least(t1, hour + INTERVAL 1 HOUR))) AS BIGINT) AS busy_s
FROM h
GROUP BY context, hour
