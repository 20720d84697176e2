-- uses: clean_contracts
WITH billed AS (SELECT contract, user_id, mac FROM contract_exports QUALIFY exported_at = max(exported_at) OVER ())
SELECT 'a_minus_b' AS which_diff, * FROM (FROM clean_contracts EXCEPT FROM billed)
UNION ALL SELECT 'b_minus_a', * FROM (FROM billed EXCEPT FROM clean_contracts)
