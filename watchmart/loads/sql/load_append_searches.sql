SELECT eventid, datetime, user_id, keyword, folder_date, date_trunc('month', folder_date)::DATE AS load_month
FROM log_search
