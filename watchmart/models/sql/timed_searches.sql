WITH cut AS (
    SELECT *, regexp_extract(
        datetime[1:23],
        '^(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?)(?:\.(\d+))?(?:Z|([+-]\d\d))?)?$',
        ['y', 'm', 'd', 'hh', 'mm', 'ss', 'fraction', 'zone']
    ) AS piece
    FROM log_search
),
numbers AS (
    SELECT
        *,
        try(make_date(piece.y::INTEGER, piece.m::INTEGER, piece.d::INTEGER)) AS on_day,
        coalesce(try_cast(piece.hh AS BIGINT), 0) AS hh,
        coalesce(try_cast(piece.mm AS BIGINT), 0) AS mm,
        coalesce(try_cast(piece.ss AS BIGINT), 0) AS ss,
        coalesce(try_cast(piece.zone AS BIGINT), 0) AS ahead,
        rpad(piece.fraction, 6, '0')::BIGINT AS micros
    FROM cut
)
SELECT
    * EXCLUDE (piece, on_day, hh, mm, ss, ahead, micros),
    CASE WHEN year(on_day) > 0 AND hh < 24 AND mm < 60 AND ss < 60 AND abs(ahead) <= 18
        THEN on_day + to_microseconds((((hh - ahead) * 60 + mm) * 60 + ss) * 1000000 + micros)
    END AS searched_at
FROM numbers
