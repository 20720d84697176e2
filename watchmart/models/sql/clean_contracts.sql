-- uses: white_space
WITH winners AS (
    SELECT DISTINCT ON (contract) contract, user_id, mac
    FROM user_contracts
    ORDER BY mac DESC NULLS LAST, user_id DESC NULLS LAST
),
cleaned AS (SELECT nullif(trim(COLUMNS(winners.*), characters), 'NULL') FROM winners, white_space)
SELECT * FROM cleaned WHERE contract IS NOT NULL AND user_id IS NOT NULL
