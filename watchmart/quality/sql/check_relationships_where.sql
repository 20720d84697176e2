-- uses: clean_content_logs, distinct_exports
SELECT log_id, contract, total_duration
FROM clean_content_logs
ANTI JOIN (FROM distinct_exports WHERE exported_at < '2022-06-01' AND user_id IS NOT NULL) USING (contract)
WHERE total_duration > 0
