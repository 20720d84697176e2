-- uses: clean_search_logs
SELECT
    event_id,
    entry_number::INTEGER AS entry_number,
    string_split(entry, ':')[1] AS plan_name,
    string_split(entry, ':')[2] AS channel,
    string_split(entry, ':')[-1] AS last_piece,
    instr(entry, ':')::INTEGER AS colon_at,
    length(entry)::INTEGER AS entry_length,
    right(entry, 3) AS ending,
    user_id || '/' || replace(entry, ':', '-') AS label
FROM (
    SELECT *, unnest(user_plans_map) AS entry, generate_subscripts(user_plans_map, 1) AS entry_number
    FROM clean_search_logs
)
WHERE entry IS NOT NULL
