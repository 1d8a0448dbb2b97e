-- Raw status codes per table.
SELECT table_name, status, count(*) AS rows,
       coalesce(trim(status) IN ('D', 'E', 'R', 'W', 'M'), false) AS known,
       coalesce(status <> trim(status), false) AS padded
FROM (
    SELECT 'runs' AS table_name, status FROM (SELECT DISTINCT * FROM runs)
    UNION ALL SELECT 'sessions', status FROM (SELECT DISTINCT * FROM sessions)
    UNION ALL SELECT 'step_logs', status FROM (SELECT DISTINCT * FROM step_logs)
) t
GROUP BY table_name, status
