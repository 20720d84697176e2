-- uses: clean_search_logs
SELECT user_id, report_month, first(keyword ORDER BY searches DESC, keyword) AS most_search
FROM (
    SELECT user_id, date_trunc('month', datetime)::TIMESTAMP AS report_month, keyword, count(*) AS searches
    FROM clean_search_logs
    WHERE keyword IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
