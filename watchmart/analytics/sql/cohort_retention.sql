-- uses: user_spine, active_days
WITH members AS (
    SELECT
        user_id,
        date_trunc('month', try_cast(regexp_extract(created_date, '^\d{4}-\d\d-\d\d$') AS DATE))::DATE AS cohort_month,
        make_date(2022, unnest([4, 5, 6, 7]), 1) AS activity_month
    FROM user_spine
),
active AS (SELECT DISTINCT user_id, date_trunc('month', day)::DATE AS activity_month, 1 AS seen FROM active_days)
SELECT
    cohort_month, activity_month,
    count(*) AS cohort_users, count(seen) AS active_users, count(seen) / count(*) AS retention
FROM members LEFT JOIN active USING (user_id, activity_month)
WHERE cohort_month IS NOT NULL
GROUP BY ALL
