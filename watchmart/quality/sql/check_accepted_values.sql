-- uses: flat_content, typed_apps
SELECT app_name, count(*) AS n_records
FROM flat_content
WHERE app_name NOT IN (SELECT app_name FROM typed_apps)
GROUP BY app_name
