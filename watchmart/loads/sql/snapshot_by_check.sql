-- uses: distinct_exports
WITH openers AS (
    SELECT * FROM distinct_exports
    QUALIFY [user_id, plan_name]
        IS DISTINCT FROM lag([user_id, plan_name]) OVER (PARTITION BY contract ORDER BY exported_at)
)
SELECT
    contract, user_id, mac, plan_name,
    exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY contract ORDER BY exported_at) AS valid_to
FROM openers
