-- uses: white_space, clean_search_logs, view_facts
WITH titles AS (
    SELECT view_facts.*, lower(trim(content_name, characters)) AS title FROM view_facts, white_space
),
asked AS (
    SELECT month(datetime) AS searched_in, lower(trim(keyword, characters)) AS wanted, user_id AS searcher
    FROM clean_search_logs, white_space
    WHERE year(datetime) = 2022 AND searched_in IN (4, 5, 6) AND wanted <> ''
),
followed AS (
    SELECT
        *,
        wanted IN (SELECT title FROM titles) AS known_title,
        EXISTS (
            FROM titles WHERE title = wanted AND report_month = searched_in AND user_id = searcher AND total_view > 0
        ) AS converted
    FROM asked
)
SELECT
    searched_in AS report_month,
    wanted AS keyword,
    count(*) AS searches,
    count(DISTINCT searcher) AS searchers,
    known_title,
    count(DISTINCT searcher) FILTER (converted) AS converted_searchers,
    converted_searchers / searchers AS conversion_rate
FROM followed
GROUP BY searched_in, wanted, known_title
