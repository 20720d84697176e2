-- uses: clean_search_logs
SELECT
    user_id,
    string_agg(keyword, '|' ORDER BY place) FILTER (place <= 5) AS recent_keywords,
    bool_or(category = 'voice') AS used_voice,
    min(platform) AS example_platform
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY keyword IS NULL, datetime DESC, keyword) AS place
    FROM clean_search_logs
)
GROUP BY user_id
