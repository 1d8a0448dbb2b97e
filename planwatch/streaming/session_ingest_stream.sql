-- The clean session table after all exports were ingested.
SELECT DISTINCT * FROM sessions
