-- uses: classify_content
WITH placed AS (
    SELECT content_type, if(total_duration < 0, 0, least(total_duration // 600 + 1, 25))::INTEGER AS bucket, log_id
    FROM classify_content
    WHERE total_duration IS NOT NULL
)
SELECT content_type, bucket, count(log_id) AS log_count
FROM (SELECT content_type, unnest(range(26))::INTEGER AS bucket FROM (SELECT DISTINCT content_type FROM placed))
LEFT JOIN placed USING (content_type, bucket)
GROUP BY ALL
