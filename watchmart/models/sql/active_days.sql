-- uses: clean_search_logs, clean_content_logs, clean_contracts, view_facts
SELECT user_id, datetime::DATE AS day FROM clean_search_logs
UNION SELECT user_id, log_date FROM clean_content_logs JOIN clean_contracts USING (contract)
UNION SELECT user_id, make_date(2022, report_month, 1) FROM view_facts
