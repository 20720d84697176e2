-- uses: white_space, monthly_top_search, keyword_labels
SELECT user_id, report_month, most_search, coalesce(category, 'Other') AS category
FROM (SELECT *, lower(trim(most_search, characters)) AS normalized_keyword FROM monthly_top_search, white_space)
LEFT JOIN keyword_labels USING (normalized_keyword)
