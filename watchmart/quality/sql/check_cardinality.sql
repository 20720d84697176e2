-- uses: flat_content, clean_content_logs
WITH delivered AS (SELECT contract, count(*) AS num_rows FROM flat_content GROUP BY contract),
kept AS (SELECT contract, count(*) AS num_rows FROM clean_content_logs GROUP BY contract)
SELECT 'raw' AS side, * FROM (FROM delivered EXCEPT FROM kept)
UNION ALL SELECT 'clean', * FROM (FROM kept EXCEPT FROM delivered)
