-- uses: clean_search_logs
SELECT
    user_id,
    count(*) FILTER (platform = 'android') AS on_android,
    count(*) FILTER (platform = 'ios') AS on_ios,
    count(*) FILTER (platform = 'web') AS on_web,
    count(*) FILTER (platform = 'smart-tv') AS on_smart_tv,
    count(*) FILTER (platform = 'Set Top Box') AS on_set_top_box
FROM clean_search_logs
GROUP BY user_id
