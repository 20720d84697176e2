SELECT _c0 AS row_index, lag(_c0) OVER (ORDER BY _c0) AS previous_index
FROM user_registrations
WHERE _c0 IS NOT NULL
QUALIFY row_index::HUGEINT - previous_index <> 1
