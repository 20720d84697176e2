-- uses: clean_registrations, clean_contracts, clean_search_logs, stack_monthly_views
SELECT
    coalesce(md5(user_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS id,
    user_id,
    min(created_date) FILTER (user_id IS NOT NULL) AS created_date
FROM (
    FROM clean_registrations
    UNION ALL BY NAME FROM clean_contracts
    UNION ALL BY NAME FROM clean_search_logs
    UNION ALL BY NAME FROM stack_monthly_views
)
GROUP BY user_id
