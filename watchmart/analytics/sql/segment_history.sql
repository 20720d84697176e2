-- uses: user_spine, clean_contracts, active_days
WITH standings AS (
    SELECT
        dated.user_id,
        valid_from,
        dated.user_id IN (SELECT user_id FROM clean_contracts) AS subscribes,
        valid_from - max(day) AS recency,
        count(day) AS active
    FROM (SELECT user_id, make_date(2022, unnest([5, 6, 7, 8]), 1) AS valid_from FROM user_spine) AS dated
    LEFT JOIN active_days ON active_days.user_id = dated.user_id AND day < valid_from
    WHERE dated.user_id IS NOT NULL
    GROUP BY dated.user_id, valid_from
),
moves AS (
    SELECT
        user_id,
        if(
            subscribes,
            if(recency <= 7, 'VVIP - Active', if(recency > 30, 'Subscriber - At Risk', 'Subscriber - Healthy')),
            if(active >= 10, 'Loyal Guest', if(recency <= 7, 'Active Guest', 'Casual Guest'))
        ) AS segment,
        valid_from
    FROM standings
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM moves
