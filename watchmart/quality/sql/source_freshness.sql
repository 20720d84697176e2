-- uses: flat_content, distinct_exports, distinct_sessions
SELECT
    *,
    TIMESTAMP '2022-08-15' AS snapshotted_at,
    (epoch_us(snapshotted_at) - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours
FROM (
    SELECT 'log_content', max(log_date)::TIMESTAMP FROM flat_content
    UNION ALL SELECT 'log_search', max(folder_date)::TIMESTAMP FROM log_search
    UNION ALL SELECT 'contract_exports', max(exported_at) FROM distinct_exports
    UNION ALL SELECT 'app_sessions', max(received_at) FROM distinct_sessions WHERE user_id IS NOT NULL
) AS deliveries(source_table, max_loaded_at)
