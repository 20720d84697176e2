-- uses: distinct_exports
WITH runs AS (
    SELECT exported_at, lead(exported_at) OVER (ORDER BY exported_at) AS next_run
    FROM (SELECT DISTINCT exported_at FROM distinct_exports)
),
sightings AS (
    SELECT
        *,
        lag(next_run) OVER exports IS DISTINCT FROM exported_at
            OR lag([user_id, plan_name]) OVER exports IS DISTINCT FROM [user_id, plan_name] AS opens,
        lead(exported_at) OVER exports IS DISTINCT FROM next_run AS then_vanishes
    FROM distinct_exports JOIN runs USING (exported_at)
    WINDOW exports AS (PARTITION BY contract ORDER BY exported_at)
),
live AS (SELECT contract, user_id, mac, plan_name, exported_at AS valid_from FROM sightings WHERE opens),
versions AS (
    SELECT *, false AS is_deleted FROM live
    UNION ALL
    SELECT live.* REPLACE (gone.next_run AS valid_from), true
    FROM (FROM sightings WHERE then_vanishes) AS gone
    ASOF JOIN live ON gone.contract = live.contract AND gone.exported_at >= live.valid_from
),
history AS (
    SELECT
        * EXCLUDE (is_deleted),
        lead(valid_from) OVER (PARTITION BY contract ORDER BY valid_from) AS valid_to,
        is_deleted
    FROM versions
)
SELECT 'new_record' AS mode, * FROM history UNION ALL SELECT 'invalidate', * FROM history WHERE NOT is_deleted
