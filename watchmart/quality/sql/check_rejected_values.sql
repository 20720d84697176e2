SELECT column_name, rejected_value, count(*) AS n_records
FROM (
    SELECT 'action', action FROM log_search WHERE action IN ('debug', 'test')
    UNION ALL SELECT 'networktype', networktype FROM log_search WHERE networktype IN ('WIFI', 'unknown')
    UNION ALL SELECT 'user_id', user_id FROM log_search WHERE user_id IN ('NULL', 'null')
) AS hits(column_name, rejected_value)
GROUP BY ALL
