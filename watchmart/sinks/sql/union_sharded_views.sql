SELECT 'views_may' AS source_relation, * FROM views_may UNION ALL SELECT 'views_june', * FROM views_june
