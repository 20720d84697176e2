-- uses: customer_360
WITH declared(model, column_name, tests) AS (VALUES
    ('clean_contracts', 'contract', ['unique', 'not_null']),
    ('clean_contracts', 'user_id', ['not_null']),
    ('clean_search_logs', 'event_id', ['unique', 'not_null']),
    ('clean_search_logs', 'user_id', ['not_null']),
    ('clean_search_logs', 'datetime', ['not_null']),
    ('clean_content_logs', 'log_id', ['unique', 'not_null']),
    ('clean_content_logs', 'contract', ['not_null']),
    ('clean_content_logs', 'log_date', ['not_null']),
    ('stack_monthly_views', 'user_id', ['not_null']),
    ('stack_monthly_views', 'report_month', ['not_null', 'expression_is_true']),
    ('clean_registrations', 'id', ['unique', 'not_null']),
    ('clean_registrations', 'user_id', ['unique', 'not_null']),
    ('clean_keyword_map', 'keyword', ['not_null']),
    ('clean_keyword_map', 'category_std', ['not_null']),
    ('user_spine', 'user_id', ['unique', 'not_null']),
    ('contract_bridge', 'contract', ['unique', 'not_null']),
    ('contract_bridge', 'user_id', ['not_null', 'relationships']),
    ('search_facts', 'event_id', ['unique', 'not_null']),
    ('search_facts', 'user_id', ['not_null', 'relationships']),
    ('content_facts', 'log_id', ['unique', 'not_null']),
    ('content_facts', 'contract', ['not_null', 'relationships']),
    ('view_facts', 'user_id', ['not_null', 'relationships']),
    ('keyword_dimension', 'keyword', ['unique', 'not_null']),
    ('customer_360', 'user_id', ['unique', 'not_null']),
    ('customer_360', 'customer_lifecycle_segment', ['accepted_values']),
    ('content_stats', 'contract', ['unique', 'not_null', 'relationships']),
    ('content_stats', 'active_days', ['accepted_range']),
    ('search_taste', 'user_id', ['not_null', 'relationships']),
    ('search_taste', 'taste_status', ['accepted_values'])
),
model_rows(model, fields) AS (
    SELECT unnest(['clean_contracts', 'contract_bridge']), to_json(t) FROM clean_contracts AS t
    UNION ALL SELECT unnest(['clean_search_logs', 'search_facts']), to_json(t) FROM clean_search_logs AS t
    UNION ALL SELECT unnest(['clean_content_logs', 'content_facts']), to_json(t) FROM clean_content_logs AS t
    UNION ALL SELECT 'stack_monthly_views', to_json(t) FROM stack_monthly_views AS t
    UNION ALL SELECT 'clean_registrations', to_json(t) FROM clean_registrations AS t
    UNION ALL SELECT 'clean_keyword_map', to_json(t) FROM keyword_mapping AS t
    UNION ALL SELECT 'user_spine', to_json(t) FROM user_spine AS t
    UNION ALL SELECT 'view_facts', to_json(t) FROM view_facts AS t
    UNION ALL SELECT 'keyword_dimension', to_json(t) FROM keyword_dimension AS t
    UNION ALL SELECT 'customer_360', to_json(t) FROM customer_360 AS t
    UNION ALL SELECT 'content_stats', to_json(t) FROM content_stats AS t
    UNION ALL SELECT 'search_taste', to_json(t) FROM search_taste AS t
),
cells AS (
    SELECT model, column_name, fields ->> column_name AS cell, count(*) AS n
    FROM model_rows JOIN declared USING (model)
    GROUP BY ALL
),
allowed(column_name, cell) AS (
    SELECT 'user_id', user_id FROM user_spine
    UNION SELECT 'contract', contract FROM clean_contracts
    UNION SELECT 'report_month', unnest(['4', '5', '6'])
    UNION SELECT 'active_days', range::VARCHAR FROM range(32)
    UNION SELECT 'taste_status', unnest(['New', 'Churned', 'Unchanged', 'Changed'])
    UNION SELECT 'customer_lifecycle_segment', unnest([
        'VVIP - Active', 'Subscriber - At Risk', 'Subscriber - Healthy', 'Loyal Guest', 'Active Guest', 'Casual Guest'
    ])
)
SELECT
    model, test, column_name,
    coalesce(sum(CASE
        WHEN cell IS NULL THEN if(test = 'not_null', n, 0)
        WHEN test = 'not_null' THEN 0
        WHEN test = 'unique' THEN if(n > 1, 1, 0)
        WHEN is_allowed THEN 0
        WHEN test = 'accepted_values' THEN 1
        ELSE n
    END), 0)::BIGINT AS failures,
    failures > 0 AS should_warn,
    failures > 0 AS should_error
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared)
LEFT JOIN cells USING (model, column_name)
LEFT JOIN (SELECT *, true AS is_allowed FROM allowed) USING (column_name, cell)
GROUP BY model, test, column_name
