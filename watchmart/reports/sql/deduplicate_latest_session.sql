-- uses: distinct_sessions
SELECT DISTINCT ON (user_id, platform) user_id, platform, session_id, started_at, ended_at, landing_url
FROM distinct_sessions
ORDER BY started_at DESC NULLS LAST, session_id DESC
