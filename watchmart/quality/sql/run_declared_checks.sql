WITH counted(test, failures) AS (
    SELECT 'unique_combination_of_columns', count(*) FROM ({check_unique_combination})
    UNION ALL SELECT 'equality', count(*) FROM ({check_table_equality})
    UNION ALL SELECT 'cardinality_equality', count(*) FROM ({check_cardinality})
    UNION ALL SELECT 'mutually_exclusive_ranges', count(*) FROM ({check_exclusive_ranges})
    UNION ALL SELECT 'sequential_values', count(*) FROM ({check_sequential_values})
    UNION ALL SELECT 'recency', count(*) FROM ({check_recency})
    UNION ALL SELECT 'relationships_where', count(*) FROM ({check_relationships_where})
    UNION ALL SELECT 'not_empty_string', count(*) FROM ({check_not_empty})
    UNION ALL
    SELECT test, coalesce(sum(failures), 0)::BIGINT
    FROM unnest(['equal_rowcount', 'fewer_rows_than']) AS tests(test) LEFT JOIN ({check_row_counts}) USING (test)
    GROUP BY test
    UNION ALL
    SELECT test, count(distinct_values)
    FROM unnest(['not_constant', 'at_least_one', 'not_null_proportion']) AS tests(test)
    LEFT JOIN ({check_group_columns}) USING (test)
    GROUP BY test
)
SELECT test, failures, failures > 0 AS should_warn, failures > 0 AS should_error FROM counted
