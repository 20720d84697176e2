-- uses: distinct_sessions
WITH dated AS (
    SELECT *, started_at::DATE AS session_date, received_at < '2022-07-01 12:00' AS came_early
    FROM distinct_sessions
    WHERE started_at IS NOT NULL
)
SELECT
    session_id, user_id, session_date,
    if(session_date < (SELECT max(session_date) FROM dated WHERE came_early), 1, 2) AS loaded_by_run
FROM dated
WHERE came_early OR (session_date < (SELECT max(session_date) FROM dated WHERE came_early)) IS NOT TRUE
