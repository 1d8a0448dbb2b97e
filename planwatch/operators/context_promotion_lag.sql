-- First completed run per job in a test context and in production.
SELECT session_name, first_test_at, first_prod_at, date_diff('second', first_test_at, first_prod_at) AS lag_s
FROM (
    SELECT session_name,
           min(began_at) FILTER (WHERE context IN ('TEST', 'UAT')) AS first_test_at,
           min(began_at) FILTER (WHERE context = 'PROD') AS first_prod_at
    FROM (SELECT DISTINCT * FROM sessions) x
    WHERE status = 'D' AND began_at IS NOT NULL AND context IS NOT NULL
    GROUP BY session_name
) t
WHERE first_test_at IS NOT NULL OR first_prod_at IS NOT NULL
