-- uses: distinct_exports
WITH runs AS (
    SELECT exported_at, lead(exported_at) OVER (ORDER BY exported_at) AS next_run
    FROM (SELECT DISTINCT exported_at FROM distinct_exports)
    QUALIFY next_run IS NOT NULL
)
SELECT
    coalesce(later.exported_at, next_run) AS exported_at,
    CASE
        WHEN earlier.contract IS NULL THEN 'joined'
        WHEN later.contract IS NULL THEN 'left'
        WHEN earlier.plan_name IS DISTINCT FROM later.plan_name THEN 'switched'
        ELSE 'stayed'
    END AS movement,
    earlier.plan_name AS from_plan,
    later.plan_name AS to_plan,
    count(*) AS contracts
FROM (FROM distinct_exports JOIN runs USING (exported_at)) AS earlier
FULL JOIN (FROM distinct_exports WHERE exported_at IN (SELECT next_run FROM runs)) AS later
    ON later.contract = earlier.contract AND later.exported_at = next_run
GROUP BY 1, 2, 3, 4
