-- uses: view_facts
SELECT
    content_name,
    sum(total_view) FILTER (report_month = 4)::BIGINT AS views_m4,
    sum(total_view) FILTER (report_month = 5)::BIGINT AS views_m5,
    sum(total_view) FILTER (report_month = 6)::BIGINT AS views_m6,
    coalesce(sum(total_view), 0)::BIGINT AS total_views,
    coalesce(views_m6, 0) - coalesce(views_m5, 0) AS june_change,
    views_m6 / nullif(views_m5, 0) AS june_ratio
FROM view_facts
GROUP BY content_name
