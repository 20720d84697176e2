-- uses: clean_content_logs
SELECT log_id, log_date, contract FROM clean_content_logs WHERE log_date IS NULL
