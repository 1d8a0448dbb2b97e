-- Rows read, quarantined, repeated and written per table.
WITH
runs_c AS (SELECT instance_id, attempt, NULLIF(plan_name, '') AS plan_name, NULLIF(context, '') AS context,
                  started_at, ended_at, NULLIF(status, '') AS status, duration_s,
                  NULLIF(error_message, '') AS error_message FROM runs),
sessions_c AS (SELECT session_id, NULLIF(session_name, '') AS session_name, NULLIF(context, '') AS context,
                      NULLIF(status, '') AS status, began_at, duration_s, updated_at FROM sessions),
step_logs_c AS (SELECT instance_id, step_id, session_id, NULLIF(status, '') AS status FROM step_logs),
instances_c AS (SELECT instance_id, plan_id, NULLIF(plan_name, '') AS plan_name FROM instances),
steps_c AS (SELECT instance_id, step_id, NULLIF(step_name, '') AS step_name, NULLIF(step_type, '') AS step_type FROM steps),
counts AS (
    SELECT 'runs' AS table_name, (SELECT count(*) FROM runs_c) AS rows_read,
           (SELECT count(*) FROM runs_c WHERE instance_id IS NULL OR attempt IS NULL) AS rows_quarantined,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM runs_c WHERE instance_id IS NOT NULL AND attempt IS NOT NULL)) AS rows_written
    UNION ALL
    SELECT 'sessions', (SELECT count(*) FROM sessions_c),
           (SELECT count(*) FROM sessions_c WHERE session_id IS NULL),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions_c WHERE session_id IS NOT NULL))
    UNION ALL
    SELECT 'step_logs', (SELECT count(*) FROM step_logs_c),
           (SELECT count(*) FROM step_logs_c WHERE instance_id IS NULL OR step_id IS NULL),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM step_logs_c WHERE instance_id IS NOT NULL AND step_id IS NOT NULL))
    UNION ALL
    SELECT 'instances', (SELECT count(*) FROM instances_c),
           (SELECT count(*) FROM instances_c WHERE instance_id IS NULL),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM instances_c WHERE instance_id IS NOT NULL))
    UNION ALL
    SELECT 'steps', (SELECT count(*) FROM steps_c),
           (SELECT count(*) FROM steps_c WHERE instance_id IS NULL OR step_id IS NULL),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM steps_c WHERE instance_id IS NOT NULL AND step_id IS NOT NULL))
)
SELECT table_name, rows_read, rows_quarantined, rows_read - rows_quarantined - rows_written AS rows_repeated, rows_written
FROM counts
