-- uses: clean_search_logs
WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        coalesce(epoch_us(datetime) - epoch_us(lag(datetime) OVER in_order) > 1800000000, true) AS begins
    FROM clean_search_logs
    WINDOW in_order AS (PARTITION BY user_id ORDER BY datetime, event_id NULLS FIRST)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY place) AS visit_number FROM marked
)
SELECT
    user_id,
    visit_number,
    min(datetime) AS started_at,
    max(datetime) AS ended_at,
    count(*) AS searches,
    count(DISTINCT keyword) AS distinct_keywords,
    arg_min(keyword, place) AS first_keyword,
    arg_max(keyword, place) AS last_keyword,
    last(category ORDER BY place) IS NOT DISTINCT FROM 'cancel' AS abandoned
FROM numbered
GROUP BY user_id, visit_number
