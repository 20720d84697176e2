-- uses: distinct_sessions
SELECT
    session_id,
    try_cast(regexp_extract(object ->> 'bitrate', '^[+-]?\d+$') AS BIGINT) AS bitrate,
    CASE lower(object ->> 'autoplay') WHEN 'true' THEN true WHEN 'false' THEN false END AS autoplay,
    autoplay::VARCHAR AS autoplay_text,
    try_cast(regexp_extract(object ->> 'trial_end', '^\d{4}-\d\d-\d\d$') AS DATE) AS trial_end,
    CASE WHEN json_type(object, 'stalls') = 'ARRAY'
        THEN [try_cast(regexp_extract(stall, '^[+-]?\d+$') AS BIGINT) FOR stall IN (object ->> '$.stalls[*]')]
    END AS stalls
FROM (SELECT session_id, try_cast(props AS JSON) AS object FROM distinct_sessions)
