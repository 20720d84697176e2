-- uses: clean_contracts
SELECT contract, count(*) AS n_records FROM clean_contracts GROUP BY ALL HAVING n_records > 1
