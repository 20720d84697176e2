WITH lists(source_table, column_name) AS (
    VALUES ('log_search', 'keyword'), ('log_search', 'platform'), ('views_june', 'contentname'), ('views_july', 'contentname')
),
cells(source_table, column_name, value, present) AS (
    SELECT 'log_search', 'keyword', keyword, true FROM log_search WHERE action = 'search'
    UNION ALL SELECT 'log_search', 'platform', platform, true FROM log_search
    UNION ALL SELECT 'views_june', 'contentname', contentname, true FROM views_june
)
SELECT
    source_table,
    column_name,
    row_number() OVER (PARTITION BY source_table, column_name ORDER BY count(*) DESC, cells.value NULLS FIRST) AS position,
    if(count(present) = 0, '(none)', cells.value) AS value,
    count(present) AS n_records,
    count(present) = 0 AS is_default
FROM lists LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name, cells.value
