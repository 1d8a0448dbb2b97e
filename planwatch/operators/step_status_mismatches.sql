-- Step links whose status differs from their session's.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
)
SELECT instance_id, step_id, session_id, session_name, step_status, session_status, updated_at
FROM ss WHERE step_status IS DISTINCT FROM session_status
