-- uses: stack_monthly_views
SELECT * EXCLUDE (total_view), count(*) AS n_records FROM stack_monthly_views GROUP BY ALL HAVING n_records > 1
