-- uses: raw_views
SELECT step_number, outcome, count(report_month) AS row_count, sum(totalview)::BIGINT AS total_views
FROM (
    SELECT step_number, outcome, unnest(held) AS held_month
    FROM (VALUES
        (1, 'written', [6]),
        (2, 'written', [4, 5]),
        (3, 'written', [4, 5, 6]),
        (4, 'skipped', [4, 5, 6]),
        (5, 'written', [4])
    ) AS steps(step_number, outcome, held)
)
LEFT JOIN raw_views ON report_month = held_month
GROUP BY ALL
