-- Running sessions longer than their job's mean.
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
SELECT x.session_id,
       (SELECT min(l.instance_id) FROM step_logs l WHERE l.session_id = x.session_id) AS instance_id,
       x.session_name, x.context, x.began_at,
       date_diff('second', x.began_at, TIMESTAMP '2025-12-01 06:00:00') AS running_s,
       js.mean_s
FROM (SELECT DISTINCT * FROM sessions) x
JOIN js ON js.session_name = x.session_name AND js.context = x.context
WHERE x.status = 'R' AND x.began_at IS NOT NULL AND js.mean_s IS NOT NULL
  AND date_diff('second', x.began_at, TIMESTAMP '2025-12-01 06:00:00') > 1.0 * js.mean_s
