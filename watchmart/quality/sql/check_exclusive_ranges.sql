-- uses: distinct_sessions
SELECT
    session_id, user_id, started_at, ended_at,
    lead(started_at) OVER (
        PARTITION BY user_id ORDER BY started_at NULLS FIRST, ended_at NULLS FIRST, session_id
    ) AS next_started_at,
    (started_at < ended_at) IS NOT TRUE AS bad_bounds,
    (ended_at > next_started_at) IS TRUE AS overlaps_next
FROM distinct_sessions
QUALIFY bad_bounds OR overlaps_next
