-- uses: white_space
SELECT coalesce(md5(user_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS id, user_id, min(created_date) AS created_date
FROM (SELECT nullif(trim(log_user_id, characters), 'NULL') AS user_id, * FROM user_registrations, white_space)
WHERE log_user_id IS NOT NULL
GROUP BY user_id
