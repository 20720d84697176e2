-- uses: clean_contracts
SELECT user_id, max(contract) AS contract, count(*) AS total_contracts, max(mac) AS primary_mac_address
FROM clean_contracts
GROUP BY user_id
