-- uses: view_summary
SELECT *, if(declaration = 'current', (SELECT count(*) FROM view_summary), 0) AS rows_written
FROM (VALUES
    ('current', 'latest_view_month', 'ok'),
    ('current', 'active_months_count', 'ok'),
    ('current', 'total_views_all_time', 'ok'),
    ('current', 'user_id', 'ok'),
    ('stale', 'user_id', 'mistyped'),
    ('stale', 'total_views_all_time', 'ok'),
    ('stale', 'active_months_count', 'ok'),
    ('stale', 'top_screen', 'missing'),
    ('stale', 'latest_view_month', 'extra')
) AS verdicts(declaration, column_name, verdict)
