-- uses: timed_searches
SELECT eventid, datetime, platform, folder_date FROM timed_searches WHERE searched_at::DATE > folder_date + 1
