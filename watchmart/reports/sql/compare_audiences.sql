-- uses: stack_monthly_views
WITH may AS (SELECT user_id, content_name FROM stack_monthly_views WHERE report_month = 5),
june AS (SELECT user_id, content_name FROM stack_monthly_views WHERE report_month = 6)
SELECT *, 'may_only' AS membership FROM (FROM may EXCEPT FROM june)
UNION ALL SELECT *, 'both' FROM (FROM may INTERSECT FROM june)
UNION ALL SELECT *, 'june_only' FROM (FROM june EXCEPT FROM may)
