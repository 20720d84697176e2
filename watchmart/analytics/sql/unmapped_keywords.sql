-- uses: white_space, clean_search_logs, monthly_top_search, keyword_labels
WITH searched AS (
    SELECT
        lower(trim(keyword, characters)) AS normalized_keyword, count(*) AS searches, count(DISTINCT user_id) AS users
    FROM clean_search_logs, white_space
    GROUP BY ALL
),
topped AS (
    SELECT lower(trim(most_search, characters)) AS normalized_keyword, count(*) AS tops
    FROM monthly_top_search, white_space
    GROUP BY ALL
)
SELECT normalized_keyword AS keyword, searches, users, coalesce(tops, 0) AS top_search_count
FROM searched LEFT JOIN topped USING (normalized_keyword) ANTI JOIN keyword_labels USING (normalized_keyword)
WHERE normalized_keyword <> ''
