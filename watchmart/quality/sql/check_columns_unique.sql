SELECT column_name, unique_field, count(*) AS n_records
FROM (
    SELECT '_c0', _c0::VARCHAR FROM user_registrations
    UNION ALL SELECT 'log_user_id', log_user_id FROM user_registrations
) AS cells(column_name, unique_field)
GROUP BY ALL
HAVING count(unique_field) > 1
