-- uses: flat_content, clean_content_logs
WITH batch AS (FROM clean_content_logs WHERE log_date IS NULL OR log_date >= '2022-04-24')
SELECT mode, log_date, count(*) AS row_count, sum(total_duration)::BIGINT AS total_duration
FROM (
    SELECT unnest(['dynamic', 'static']) AS mode, log_date, total_duration FROM batch
    UNION ALL
    SELECT 'dynamic', log_date, total_duration
    FROM flat_content ANTI JOIN batch ON batch.log_date IS NOT DISTINCT FROM flat_content.log_date
    UNION ALL
    SELECT 'static', log_date, total_duration
    FROM flat_content
    WHERE (log_date BETWEEN '2022-04-22' AND '2022-04-30') IS NOT TRUE
)
GROUP BY mode, log_date
