-- uses: flat_content, clean_content_logs, timed_searches, clean_search_logs
WITH events AS (
    SELECT first(searched_at ORDER BY datetime DESC) AS searched_at, count(*) - 1 AS repeats
    FROM timed_searches
    GROUP BY eventid
)
SELECT * FROM (
    SELECT 'log_content', 'kept', count(*) FROM clean_content_logs
    UNION ALL SELECT 'log_content', 'no_id', count(*) - count(_id) FROM flat_content
    UNION ALL SELECT 'log_content', 'superseded', count(_id) - count(DISTINCT _id) FROM flat_content
    UNION ALL
    SELECT 'log_content', 'no_contract', count(DISTINCT _id) - (SELECT count(*) FROM clean_content_logs)
    FROM flat_content
    UNION ALL SELECT 'log_search', 'kept', count(*) FROM clean_search_logs
    UNION ALL SELECT 'log_search', 'superseded', sum(repeats)::BIGINT FROM events
    UNION ALL SELECT 'log_search', 'invalid_time', count(*) - count(searched_at) FROM events
    UNION ALL SELECT 'log_search', 'no_user', count(searched_at) - (SELECT count(*) FROM clean_search_logs) FROM events
) AS outcomes(source_table, outcome, row_count)
WHERE row_count > 0
