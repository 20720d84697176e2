SELECT
    later.*,
    CASE
        WHEN earlier.is_subscriber IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM ({customer_360}) AS later
LEFT JOIN (
    WITH log_search AS (SELECT * FROM main.log_search WHERE folder_date < '2022-07-15'),
    views_june AS (SELECT * FROM main.views_june LIMIT 0)
    SELECT * FROM ({customer_360})
) AS earlier ON earlier.user_id IS NOT DISTINCT FROM later.user_id
