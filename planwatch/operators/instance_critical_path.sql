-- The chain of sessions back from the one that ended last, found one session at a time.
WITH RECURSIVE
s AS (
    SELECT DISTINCT l.instance_id, x.session_id, x.session_name, x.context, x.began_at,
           CASE WHEN duration_s IS NOT NULL THEN began_at + to_seconds(duration_s)
                WHEN x.status = 'R' THEN TIMESTAMP '2025-12-01 06:00:00' END AS ended_at
    FROM step_logs l JOIN sessions x ON x.session_id = l.session_id
),
t AS (SELECT * FROM s WHERE began_at IS NOT NULL AND ended_at IS NOT NULL),
c AS (
    SELECT instance_id, arg_max(session_id, (ended_at, session_id)) AS session_id,
           arg_max(began_at, (ended_at, session_id)) AS began_at, [arg_max(session_id, (ended_at, session_id))] AS path
    FROM t GROUP BY instance_id
    UNION ALL
    SELECT t.instance_id, arg_max(t.session_id, (t.ended_at, t.session_id)),
           arg_max(t.began_at, (t.ended_at, t.session_id)), list_append(c.path, arg_max(t.session_id, (t.ended_at, t.session_id)))
    FROM c JOIN t ON t.instance_id = c.instance_id AND t.ended_at <= c.began_at AND NOT list_contains(c.path, t.session_id)
    GROUP BY t.instance_id, c.path
),
p AS (
    SELECT t.*, row_number() OVER w AS position, lag(t.ended_at) OVER w AS previous_end
    FROM c JOIN t ON t.instance_id = c.instance_id AND t.session_id = c.session_id
    WINDOW w AS (PARTITION BY t.instance_id ORDER BY len(c.path) DESC)
),
u AS (
    SELECT session_name, context, sum(duration_s) / NULLIF(count(duration_s), 0) AS usual_s
    FROM (SELECT DISTINCT * FROM sessions) WHERE status = 'D' GROUP BY session_name, context
)
SELECT instance_id, position, session_id, p.session_name, began_at, ended_at,
       date_diff('second', previous_end, began_at) AS wait_s, usual_s
FROM p LEFT JOIN u ON u.session_name = p.session_name AND u.context = p.context
