-- Steps needing several sessions, with seconds lost to failed tries.
WITH
ss AS (
    SELECT l.instance_id, l.step_id, l.status AS step_status,
           x.session_id, x.session_name, x.context, x.status AS session_status,
           x.began_at, x.duration_s, x.updated_at
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
)
SELECT g.instance_id, g.step_id, st.step_name, g.tries, g.failed_tries, g.lost_s, g.final_status
FROM (
    SELECT instance_id, step_id,
           count(DISTINCT session_id) AS tries,
           count(DISTINCT CASE WHEN session_status = 'E' THEN session_id END) AS failed_tries,
           CAST(coalesce((SELECT sum(d.duration_s) FROM (SELECT DISTINCT session_id, duration_s FROM ss q
                           WHERE q.instance_id = ss.instance_id AND q.step_id = ss.step_id
                             AND q.session_status = 'E') d), 0) AS BIGINT) AS lost_s,
           arg_max(session_status, struct_pack(b := began_at IS NOT NULL, t := began_at, i := session_id)) AS final_status
    FROM ss
    GROUP BY instance_id, step_id
) g
LEFT JOIN steps st ON st.instance_id = g.instance_id AND st.step_id = g.step_id
WHERE g.tries >= 2
