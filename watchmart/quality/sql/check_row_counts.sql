-- uses: raw_views
WITH counted AS (
    SELECT contentname, count(*) FILTER (report_month = 5) AS count_a, count(*) FILTER (report_month = 6) AS count_b
    FROM raw_views
    WHERE report_month IN (5, 6)
    GROUP BY contentname
)
SELECT 'equal_rowcount' AS test, *, abs(count_a - count_b) AS failures FROM counted WHERE count_a <> count_b
UNION ALL
SELECT 'fewer_rows_than', *, if(count_a = count_b, 1, count_a - count_b) FROM counted WHERE count_a >= count_b
