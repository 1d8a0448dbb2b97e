-- Running jobs per instance and their oldest update, once all rows arrived.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
)
SELECT instance_id, string_agg(session_name, '; ' ORDER BY session_name) AS running_sessions,
       min(updated_at) AS oldest_update
FROM ss
WHERE step_status = 'R' AND session_status = 'R'
GROUP BY instance_id
