-- How often two steps of a plan ran one after the other or at the same time.
WITH
s AS (
    SELECT l.instance_id, l.step_id, min(x.began_at) AS b, max(x.began_at + to_seconds(x.duration_s)) AS e
    FROM step_logs l JOIN sessions x ON x.session_id = l.session_id
    WHERE x.began_at IS NOT NULL AND x.duration_s IS NOT NULL
    GROUP BY l.instance_id, l.step_id
)
SELECT i.plan_id, p.step_id AS step_a, q.step_id AS step_b, count(*) AS instances,
       count(*) FILTER (p.e <= q.b AND NOT q.e <= p.b) AS a_first,
       count(*) FILTER (q.e <= p.b AND NOT p.e <= q.b) AS b_first,
       count(*) FILTER ((p.e <= q.b) = (q.e <= p.b)) AS together
FROM s p JOIN s q ON q.instance_id = p.instance_id AND p.step_id < q.step_id
JOIN instances i ON i.instance_id = p.instance_id
GROUP BY ALL
