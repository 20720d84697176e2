-- uses: white_space, flat_content
WITH winners AS (
    SELECT * FROM flat_content
    WHERE _id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY _id
        ORDER BY log_date DESC, contract DESC, mac_address DESC, app_name DESC, total_duration DESC
    )
)
SELECT
    _id AS log_id,
    log_date,
    trim(winners.contract, characters) AS contract,
    nullif(trim(mac_address, characters), 'NULL') AS mac_address,
    app_name,
    total_duration
FROM winners, white_space
WHERE trim(winners.contract, characters) NOT IN ('NULL', '0')
