-- First begin and last end of each instance step.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
)
SELECT instance_id, step_id,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN session_status = 'E' THEN session_id END) AS failed,
       min(began_at) AS first_began_at,
       max(began_at + to_seconds(duration_s)) AS last_ended_at,
       CAST(sum(duration_s) AS BIGINT) AS worked_s,
       arg_max(session_status, struct_pack(b := began_at IS NOT NULL, t := began_at, i := session_id)) AS last_status
FROM ss
GROUP BY instance_id, step_id
