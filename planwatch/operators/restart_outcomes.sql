-- What became of the restart after each failed attempt, per error.
WITH
r AS (
    SELECT DISTINCT instance_id, attempt, trim(status) AS status,
           CASE WHEN trim(status) = 'E' AND error_message IS NOT NULL AND NOT regexp_full_match(error_message, '\s*')
                THEN lower(regexp_replace(regexp_replace(trim(split_part(error_message, chr(10), 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                                                         '[0-9]+', '#', 'g'), '\s+', ' ', 'g')) END AS signature
    FROM runs
),
n AS (
    SELECT f.instance_id, f.attempt, f.signature, min(x.attempt) AS next_attempt
    FROM r f LEFT JOIN r x ON x.instance_id = f.instance_id AND x.attempt > f.attempt
    WHERE f.signature IS NOT NULL
    GROUP BY ALL
),
o AS (
    SELECT n.signature,
           CASE WHEN next_attempt IS NULL THEN 'none'
                WHEN x.status = 'D' THEN 'cured'
                WHEN x.status = 'E' AND x.signature = n.signature THEN 'same'
                WHEN x.status = 'E' THEN 'another'
                ELSE 'other' END AS outcome
    FROM n LEFT JOIN r x ON x.instance_id = n.instance_id AND x.attempt = n.next_attempt
)
SELECT signature, count(*) AS failures,
       count(*) FILTER (outcome = 'none') AS not_restarted,
       count(*) FILTER (outcome = 'cured') AS cured,
       count(*) FILTER (outcome = 'same') AS same_error,
       count(*) FILTER (outcome = 'another') AS other_error,
       count(*) FILTER (outcome = 'other') AS other,
       count(*) FILTER (outcome = 'cured') / NULLIF(count(*) FILTER (outcome IN ('cured', 'same', 'another')), 0) AS cure_rate
FROM o
GROUP BY signature
