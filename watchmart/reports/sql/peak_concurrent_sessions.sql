-- uses: distinct_sessions
WITH spans AS (
    SELECT platform, date_trunc('second', started_at) AS opens, date_trunc('second', ended_at) AS closes
    FROM distinct_sessions
    WHERE opens < closes
),
moments AS (
    SELECT platform, opens AS moment FROM spans
    UNION SELECT platform, unnest(range(opens::DATE + INTERVAL 1 DAY, closes, INTERVAL 1 DAY)) FROM spans
)
SELECT moment::DATE AS day, moments.platform, count(*) AS peak, moment AS peak_at
FROM moments JOIN spans ON spans.platform IS NOT DISTINCT FROM moments.platform AND opens <= moment AND moment < closes
GROUP BY moments.platform, moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE, moments.platform ORDER BY count(*) DESC, moment) = 1
