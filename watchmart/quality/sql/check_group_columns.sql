WITH measured AS (
    SELECT platform, count(DISTINCT networktype) AS distinct_values, count(networktype) / count(*) AS fill_rate
    FROM log_search
    GROUP BY platform
)
SELECT 'not_constant' AS test, * FROM measured WHERE distinct_values = 1
UNION ALL SELECT 'at_least_one', * FROM measured WHERE distinct_values = 0
UNION ALL SELECT 'not_null_proportion', * FROM measured WHERE fill_rate < 0.9
