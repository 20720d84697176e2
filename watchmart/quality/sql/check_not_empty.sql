-- uses: white_space
SELECT eventid, folder_date, keyword, length(keyword) = 0 AS fails_untrimmed
FROM log_search, white_space
WHERE trim(keyword, characters) = ''
