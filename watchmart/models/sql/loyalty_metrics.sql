-- uses: active_days, user_spine
SELECT
    user_id,
    min(day) AS first_active_date,
    max(day) AS last_active_date,
    count(day) AS total_active_days,
    created_date AS registration_date,
    DATE '2022-08-01' - max(day) AS days_since_last_activity,
    max(day) - try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS tenure_days
FROM active_days JOIN user_spine USING (user_id)
GROUP BY user_id, created_date
