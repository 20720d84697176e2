-- uses: clean_search_logs
SELECT
    event_id,
    [platform, network_type] AS device_tags,
    if(user_plans_map IS NULL, NULL, user_plans_map || [platform, network_type, category]) AS all_tags
FROM clean_search_logs
