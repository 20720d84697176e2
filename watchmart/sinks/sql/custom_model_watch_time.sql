-- uses: clean_content_logs, clean_contracts
SELECT
    user_id,
    count(DISTINCT contract) AS watched_contracts,
    count(*) AS log_count,
    sum(total_duration)::BIGINT AS total_duration
FROM clean_content_logs JOIN (SELECT DISTINCT contract, user_id FROM clean_contracts) USING (contract)
GROUP BY user_id
