-- uses: distinct_exports
WITH openers AS (
    SELECT * FROM distinct_exports
    WINDOW exports AS (PARTITION BY contract ORDER BY exported_at)
    QUALIFY row_number() OVER exports = 1 OR (
        first_value(updated_at) OVER exports IS NOT NULL
        AND updated_at > max(updated_at) OVER (exports ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)
SELECT
    contract, user_id, mac, plan_name,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY contract ORDER BY exported_at) AS valid_to,
    md5(coalesce(epoch_us(updated_at)::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-' || contract) AS scd_id
FROM openers
