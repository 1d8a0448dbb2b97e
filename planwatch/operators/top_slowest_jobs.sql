-- The ten slowest jobs per context.
WITH
js AS (
    SELECT session_name, context,
           count(*) AS done_sessions,
           count(duration_s) AS timed_sessions,
           CAST(sum(duration_s) AS BIGINT) AS sum_s,
           CAST(sum(duration_s) AS DOUBLE) / NULLIF(count(duration_s), 0) AS mean_s,
           min(duration_s) AS min_s,
           max(duration_s) AS max_s
    FROM (SELECT DISTINCT * FROM sessions) x
    WHERE status = 'D'
    GROUP BY session_name, context
)
SELECT context, rank, session_name, mean_s, timed_sessions
FROM (
    SELECT context, CAST(row_number() OVER (PARTITION BY context ORDER BY mean_s DESC, session_name) AS INTEGER) AS rank,
           session_name, mean_s, timed_sessions
    FROM js
    WHERE context IS NOT NULL AND mean_s IS NOT NULL
) t
WHERE rank <= 10
