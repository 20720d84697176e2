-- uses: clean_content_logs, typed_apps
SELECT log_id, contract, log_date, total_duration, coalesce(label, 'Other') AS content_type
FROM clean_content_logs LEFT JOIN typed_apps USING (app_name)
