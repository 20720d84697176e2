-- uses: white_space, raw_views
SELECT
    nullif(trim(raw_views.user_id, characters), 'NULL') AS user_id,
    contentname AS content_name, screenname AS screen_name, totalview AS total_view, report_month
FROM raw_views, white_space
WHERE raw_views.user_id IS NOT NULL
