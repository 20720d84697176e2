SELECT
    source_relation, user_id, platform, keyword,
    make_timestamp(epoch_us(started_at)) AS started_at,
    totalview::DECIMAL(28, 6) AS totalview
FROM (
    SELECT 'log_search' AS source_relation, * FROM log_search
    UNION ALL BY NAME SELECT 'app_sessions' AS source_relation, * FROM app_sessions
    UNION ALL BY NAME SELECT 'views_june' AS source_relation, * FROM views_june
)
WHERE user_id IS NOT NULL
