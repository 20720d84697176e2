-- uses: active_days, clean_contracts
SELECT
    date_day,
    count(DISTINCT user_id) FILTER (day = date_day) AS active_users,
    count(DISTINCT user_id) FILTER (day = date_day AND subscribes) AS active_subscribers,
    count(DISTINCT user_id) AS active_users_7d
FROM (SELECT DATE '2022-04-01' + range::INTEGER AS date_day FROM range(122))
LEFT JOIN (SELECT *, user_id IN (SELECT user_id FROM clean_contracts) AS subscribes FROM active_days)
    ON day BETWEEN date_day - 6 AND date_day
GROUP BY date_day
