-- Idle seconds before each restart.
WITH
r AS (SELECT DISTINCT * FROM runs)
SELECT cur.instance_id, cur.attempt, prev.attempt AS previous_attempt, prev.status AS previous_status,
       prev.ended_at AS previous_ended_at, cur.started_at,
       date_diff('second', prev.ended_at, cur.started_at) AS gap_s
FROM r cur
JOIN r prev ON prev.instance_id = cur.instance_id
 AND prev.attempt = (SELECT max(p.attempt) FROM r p WHERE p.instance_id = cur.instance_id AND p.attempt < cur.attempt)
