-- uses: customer_360
SELECT
    customer_lifecycle_segment,
    primary_content_category,
    count(*) AS users,
    count(*) FILTER (taste_status = 'Churned') AS churned_searchers,
    sum(viewership_total_views)::BIGINT AS total_views,
    avg(total_active_days_count) AS mean_active_days,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_lifecycle_segment) AS share_of_segment
FROM customer_360
GROUP BY customer_lifecycle_segment, primary_content_category
