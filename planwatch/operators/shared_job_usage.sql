-- Plans, contexts and sessions per job name.
WITH
x AS (SELECT DISTINCT * FROM sessions),
l AS (SELECT DISTINCT * FROM step_logs WHERE session_id IS NOT NULL)
SELECT x.session_name,
       count(DISTINCT x.session_id) AS sessions,
       count(DISTINCT x.context) AS contexts,
       count(DISTINCT x.session_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.session_id = x.session_id)) AS standalone,
       (SELECT count(DISTINCT i.plan_id) FROM l JOIN instances i ON i.instance_id = l.instance_id
          JOIN x y ON y.session_id = l.session_id WHERE y.session_name = x.session_name) AS plans,
       CAST(count(DISTINCT x.session_id) AS DOUBLE) / (SELECT count(*) FROM x) AS share
FROM x
GROUP BY x.session_name
