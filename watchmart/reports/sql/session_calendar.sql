-- uses: distinct_sessions
SELECT
    session_id,
    started_at::DATE - dayofweek(started_at)::INTEGER AS week_start,
    last_day(started_at) AS month_end,
    last_day(date_trunc('quarter', started_at) + INTERVAL 2 MONTH) AS quarter_end,
    started_at + INTERVAL 1 MONTH AS month_later,
    date_diff('hour', started_at, received_at) AS hours_crossed,
    received_at::DATE - started_at::DATE AS days_crossed,
    (received_at::DATE - dayofweek(received_at)::INTEGER - week_start) // 7 AS weeks_crossed,
    date_diff('month', started_at, received_at) AS months_crossed
FROM distinct_sessions
