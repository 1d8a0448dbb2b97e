-- Latest failed session begin per instance.
WITH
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
SELECT * FROM lf
