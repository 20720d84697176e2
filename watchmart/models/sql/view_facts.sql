-- uses: stack_monthly_views
SELECT * FROM stack_monthly_views WHERE user_id IS NOT NULL AND content_name IS NOT NULL
