-- Runs of at least two consecutive failed sessions per job and context.
WITH x AS (SELECT DISTINCT * FROM sessions WHERE began_at IS NOT NULL),
r AS (
    SELECT session_name, context, began_at, status,
           row_number() OVER w
           - sum(CASE WHEN status = 'E' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM x
    WINDOW w AS (PARTITION BY session_name, context ORDER BY began_at, session_id)
)
SELECT session_name, context, count(*) AS failures, min(began_at) AS first_failure_at, max(began_at) AS last_failure_at
FROM r
WHERE status = 'E'
GROUP BY session_name, context, grp
HAVING count(*) >= 2
