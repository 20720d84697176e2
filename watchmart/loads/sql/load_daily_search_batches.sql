-- uses: clean_search_logs
SELECT datetime::DATE AS search_date, platform, count(*) AS searches, count(DISTINCT user_id) AS users
FROM clean_search_logs
WHERE search_date BETWEEN '2022-06-01' AND '2022-07-31'
GROUP BY ALL
