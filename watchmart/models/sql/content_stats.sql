-- uses: classify_content
WITH typed AS (SELECT * FROM classify_content WHERE content_type <> 'Other'),
totals AS (
    SELECT
        contract,
        count(DISTINCT log_date) AS active_days,
        sum(if(content_type = 'Truyen Hinh', total_duration, 0))::BIGINT AS duration_truyen_hinh,
        sum(if(content_type = 'Phim Truyen', total_duration, 0))::BIGINT AS duration_phim_truyen,
        sum(if(content_type = 'The Thao', total_duration, 0))::BIGINT AS duration_the_thao,
        sum(if(content_type = 'Thieu Nhi', total_duration, 0))::BIGINT AS duration_thieu_nhi,
        sum(if(content_type = 'Giai Tri', total_duration, 0))::BIGINT AS duration_giai_tri
    FROM typed
    GROUP BY contract
),
watched AS (
    SELECT
        contract,
        content_type,
        sum(total_duration) AS seconds,
        list_position(['Truyen Hinh', 'Phim Truyen', 'The Thao', 'Thieu Nhi', 'Giai Tri'], content_type) AS priority
    FROM typed
    GROUP BY contract, content_type
    HAVING seconds > 0
),
tastes AS (
    SELECT
        contract,
        first(content_type ORDER BY seconds DESC, priority) AS favourite,
        string_agg(content_type, '-' ORDER BY content_type) AS profile
    FROM watched
    GROUP BY contract
)
SELECT totals.*, coalesce(favourite, 'None') AS most_watch, coalesce(profile, '') AS taste
FROM totals LEFT JOIN tastes USING (contract)
