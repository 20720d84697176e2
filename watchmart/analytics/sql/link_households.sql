-- uses: clean_contracts, clean_content_logs
WITH RECURSIVE links AS (
    SELECT DISTINCT 'c' || contract AS a, b
    FROM (
        SELECT contract, 'u' || user_id AS b FROM clean_contracts
        UNION ALL SELECT contract, 'm' || lower(mac) FROM clean_contracts
        UNION ALL SELECT contract, 'm' || lower(mac_address) FROM clean_content_logs
    )
    WHERE lower(contract) NOT IN ('', 'null') AND b NOT IN ('m', 'mnull')
),
least_user(node, household_id) USING KEY (node) AS (
    SELECT DISTINCT 'u' || user_id, user_id FROM clean_contracts
    UNION ALL
    SELECT edge.b, min(sender.household_id)
    FROM least_user AS sender
    JOIN (FROM links UNION ALL SELECT b, a FROM links) AS edge ON edge.a = sender.node
    LEFT JOIN recurring.least_user AS known ON known.node = edge.b
    WHERE known.node IS NULL OR sender.household_id < known.household_id
    GROUP BY edge.b
)
SELECT node[2:] AS user_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size
FROM least_user
WHERE node[1] = 'u'
