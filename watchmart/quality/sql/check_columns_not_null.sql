SELECT *, true AS should_warn, true AS should_error
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM log_search) ON COLUMNS(*) INTO NAME column_name VALUE failures)
WHERE failures > 0
