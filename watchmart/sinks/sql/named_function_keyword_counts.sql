-- uses: white_space
SELECT
    lower(trim(keyword, characters)) AS normalized_keyword,
    count(*) AS row_count,
    count(DISTINCT keyword) AS spellings
FROM log_search, white_space
GROUP BY ALL
