-- Links pointing at missing rows, per kind.
WITH l AS (SELECT DISTINCT * FROM step_logs), x AS (SELECT DISTINCT * FROM sessions), r AS (SELECT DISTINCT * FROM runs)
SELECT 'step_log_without_session' AS check_name,
       (SELECT count(*) FROM l WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM x)) AS rows
UNION ALL SELECT 'step_log_without_step',
       (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.instance_id = l.instance_id AND s.step_id = l.step_id))
UNION ALL SELECT 'run_without_instance',
       (SELECT count(DISTINCT instance_id) FROM r WHERE instance_id NOT IN (SELECT instance_id FROM instances))
UNION ALL SELECT 'instance_without_run',
       (SELECT count(*) FROM instances WHERE instance_id NOT IN (SELECT instance_id FROM r))
UNION ALL SELECT 'step_without_instance',
       (SELECT count(DISTINCT instance_id) FROM steps WHERE instance_id NOT IN (SELECT instance_id FROM instances))
UNION ALL SELECT 'session_without_step_log',
       (SELECT count(*) FROM x WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.session_id = x.session_id))
