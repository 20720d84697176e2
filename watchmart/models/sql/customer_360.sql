-- uses: user_spine, contract_rollup, content_stats, view_summary, search_taste, loyalty_metrics, lifecycle_segments
SELECT
    user_spine.user_id,
    created_date AS registration_date,
    contract,
    primary_mac_address AS mac_address,
    is_subscriber,
    total_contracts,
    ifnull(active_days, 0) AS content_total_active_days,
    most_watch AS primary_content_category,
    ifnull(total_views_all_time, 0) AS viewership_total_views,
    active_months_count AS viewership_active_months,
    most_search_m7 AS latest_search_keyword,
    category_m7 AS latest_search_category,
    taste_status,
    first_active_date,
    last_active_date,
    ifnull(days_since_last_activity, 999) AS days_since_last_activity,
    ifnull(total_active_days, 0) AS total_active_days_count,
    customer_lifecycle_segment
FROM user_spine
NATURAL LEFT JOIN contract_rollup
NATURAL LEFT JOIN content_stats
NATURAL LEFT JOIN view_summary
NATURAL LEFT JOIN search_taste
NATURAL LEFT JOIN loyalty_metrics
JOIN lifecycle_segments ON lifecycle_segments.user_id IS NOT DISTINCT FROM user_spine.user_id
