-- uses: clean_content_logs
SELECT layout, partition_value, count(*) AS row_count, min(contract) AS first_contract, max(contract) AS last_contract
FROM (
    SELECT 'day' AS layout, log_date::VARCHAR AS partition_value, contract FROM clean_content_logs
    UNION ALL
    SELECT
        'range',
        if(total_duration NOT BETWEEN 0 AND 86399, 'outside', (total_duration // 3600 * 3600)::VARCHAR),
        contract
    FROM clean_content_logs
)
GROUP BY ALL
