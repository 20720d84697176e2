SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(ended_at)) AS ended_at,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM app_sessions
