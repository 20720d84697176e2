-- uses: distinct_exports
SELECT latest.* REPLACE (min(latest.exported_at) OVER (PARTITION BY contract) AS exported_at)
FROM distinct_exports AS latest
QUALIFY latest.exported_at = max(latest.exported_at) OVER (PARTITION BY contract)
