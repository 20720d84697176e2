-- uses: categorize_searches
SELECT
    user_id,
    any_value(most_search) FILTER (month(report_month) = 6) AS most_search_m6,
    any_value(most_search) FILTER (month(report_month) = 7) AS most_search_m7,
    any_value(category) FILTER (month(report_month) = 6) AS category_m6,
    any_value(category) FILTER (month(report_month) = 7) AS category_m7,
    if(
        count(*) = 2,
        if(count(DISTINCT category) = 1, 'Unchanged', 'Changed'),
        if(month(min(report_month)) = 7, 'New', 'Churned')
    ) AS taste_status
FROM categorize_searches
WHERE report_month IN ('2022-06-01', '2022-07-01')
GROUP BY user_id
