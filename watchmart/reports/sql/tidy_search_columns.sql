SELECT
    nullif(COLUMNS('^(eventid|datetime|user_id|keyword|category|platform|networktype)$'), '') AS 'search_\1',
    folder_date AS search_folder_date
FROM log_search
