-- uses: clean_search_logs
SELECT event_id, user_id, datetime AS search_datetime, keyword, category, platform, network_type FROM clean_search_logs
