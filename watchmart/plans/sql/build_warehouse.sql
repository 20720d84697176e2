-- uses: customer_360, device_summary
SELECT model, layer, if(layer = 'marts', 'table', 'view') AS kind, row_count
FROM (
    SELECT 'clean_contracts', 'staging', count(*) FROM clean_contracts
    UNION ALL SELECT 'clean_content_logs', 'staging', count(*) FROM clean_content_logs
    UNION ALL SELECT 'clean_search_logs', 'staging', count(*) FROM clean_search_logs
    UNION ALL SELECT 'clean_registrations', 'staging', count(*) FROM clean_registrations
    UNION ALL SELECT 'stack_monthly_views', 'staging', count(*) FROM stack_monthly_views
    UNION ALL SELECT 'clean_april', 'staging', count(*) FROM stack_monthly_views WHERE report_month = 4
    UNION ALL SELECT 'clean_may', 'staging', count(*) FROM stack_monthly_views WHERE report_month = 5
    UNION ALL SELECT 'clean_june', 'staging', count(*) FROM stack_monthly_views WHERE report_month = 6
    UNION ALL SELECT 'clean_keyword_map', 'staging', count(*) FROM keyword_mapping
    UNION ALL SELECT 'contract_bridge', 'intermediate', count(*) FROM clean_contracts
    UNION ALL SELECT 'content_facts', 'intermediate', count(*) FROM clean_content_logs
    UNION ALL SELECT 'search_facts', 'intermediate', count(*) FROM clean_search_logs
    UNION ALL SELECT 'view_facts', 'intermediate', count(*) FROM view_facts
    UNION ALL SELECT 'user_spine', 'intermediate', count(*) FROM user_spine
    UNION ALL SELECT 'keyword_dimension', 'intermediate', count(*) FROM keyword_dimension
    UNION ALL SELECT 'monthly_top_search', 'intermediate', count(*) FROM monthly_top_search
    UNION ALL SELECT 'view_summary', 'intermediate', count(*) FROM view_summary
    UNION ALL SELECT 'device_summary', 'intermediate', count(*) FROM device_summary
    UNION ALL SELECT 'loyalty_metrics', 'intermediate', count(*) FROM loyalty_metrics
    UNION ALL SELECT 'content_stats', 'marts', count(*) FROM content_stats
    UNION ALL SELECT 'search_taste', 'marts', count(*) FROM search_taste
    UNION ALL SELECT 'customer_360', 'marts', count(*) FROM customer_360
) AS sizes(model, layer, row_count)
