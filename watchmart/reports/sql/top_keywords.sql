-- uses: clean_search_logs
SELECT row_number() OVER (ORDER BY count(*) DESC, keyword)::INTEGER AS position, keyword, count(*) AS searches
FROM clean_search_logs
WHERE keyword IS NOT NULL
GROUP BY keyword
QUALIFY position <= 100
