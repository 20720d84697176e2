-- uses: clean_search_logs
SELECT platform, max(datetime) AS most_recent, TIMESTAMP '2022-07-25' AS threshold
FROM clean_search_logs
GROUP BY platform
HAVING most_recent < threshold
