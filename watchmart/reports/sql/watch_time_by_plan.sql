-- uses: classify_content, distinct_exports
SELECT
    billed.contract IS NOT NULL AS is_billed,
    plan_name,
    content_type,
    count(DISTINCT viewing.contract) AS contracts,
    count(*) AS log_count,
    sum(total_duration)::BIGINT AS total_duration
FROM (
    SELECT *, (SELECT max(exported_at) FROM distinct_exports WHERE exported_at::DATE <= log_date) AS in_force
    FROM classify_content
) AS viewing
LEFT JOIN distinct_exports AS billed ON billed.contract = viewing.contract AND exported_at = in_force
GROUP BY ALL
