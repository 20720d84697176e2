-- uses: view_facts
SELECT
    user_id,
    sum(views)::BIGINT AS total_views_all_time,
    count(*) AS active_months_count,
    max(report_month) AS latest_view_month
FROM (SELECT user_id, report_month, sum(total_view) AS views FROM view_facts GROUP BY ALL)
GROUP BY user_id
