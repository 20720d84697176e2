-- uses: distinct_exports
WITH marked AS (
    SELECT *, epoch_us(exported_at) - epoch_us(lag(exported_at) OVER in_order) > 45 * 86400000000 AS follows_lapse
    FROM distinct_exports
    WINDOW in_order AS (PARTITION BY contract ORDER BY exported_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_lapse) OVER (PARTITION BY contract ORDER BY exported_at) AS period FROM marked
)
SELECT
    contract,
    min(exported_at) AS first_seen_at,
    max(exported_at) AS last_seen_at,
    last(user_id ORDER BY exported_at) AS user_id,
    first(plan_name ORDER BY exported_at) AS first_plan,
    last(plan_name ORDER BY exported_at) AS plan_name
FROM numbered
GROUP BY contract, period
