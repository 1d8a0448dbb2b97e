-- Failed sessions per plan and step name.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
),
ist AS (
    SELECT i.instance_id, i.plan_id, i.plan_name, st.step_id, st.step_name, st.step_type
    FROM instances i
    LEFT JOIN steps st ON st.instance_id = i.instance_id
)
SELECT ist.plan_name, ist.step_name,
       count(DISTINCT ss.session_id) AS failures,
       count(DISTINCT ss.instance_id) AS instances,
       max(ss.began_at) AS last_failure_at
FROM ss JOIN ist ON ist.instance_id = ss.instance_id AND ist.step_id = ss.step_id
WHERE ss.session_status = 'E'
GROUP BY ist.plan_name, ist.step_name
