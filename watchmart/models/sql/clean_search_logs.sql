-- uses: white_space, timed_searches
WITH winners AS (
    SELECT * FROM timed_searches
    QUALIFY 1 = row_number() OVER (
        PARTITION BY eventid
        ORDER BY datetime DESC, user_id DESC, keyword DESC, category DESC, proxy_isp DESC, platform DESC,
            networktype DESC, action DESC, list_transform(userplansmap, lambda entry: coalesce('x' || entry, '')) DESC
    )
)
SELECT
    eventid AS event_id,
    searched_at AS datetime,
    trim(winners.user_id, characters) AS user_id,
    keyword, category, proxy_isp, platform, networktype AS network_type, action, userplansmap AS user_plans_map
FROM winners, white_space
WHERE searched_at IS NOT NULL AND trim(winners.user_id, characters) <> 'NULL'
