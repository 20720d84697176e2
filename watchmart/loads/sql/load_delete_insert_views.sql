-- uses: raw_views
SELECT * FROM raw_views
QUALIFY user_id IS NULL
    OR contentname IS NULL
    OR report_month = max(report_month) OVER (PARTITION BY user_id, contentname)
