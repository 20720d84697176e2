-- uses: user_spine, clean_contracts, clean_search_logs
SELECT
    user_id,
    (SELECT max(mac) FROM clean_contracts WHERE user_id = known.user_id) AS primary_mac_address,
    (SELECT max(datetime) FROM clean_search_logs WHERE user_id = known.user_id) AS last_search_at
FROM user_spine AS known
