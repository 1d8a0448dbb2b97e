-- One alert per instance and failed session, once all rows arrived.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
)
SELECT instance_id, session_id, any_value(session_name) AS session_name, any_value(context) AS context,
       any_value(began_at) AS began_at, list(DISTINCT step_id ORDER BY step_id) AS step_ids
FROM ss
WHERE session_status = 'E'
GROUP BY instance_id, session_id
