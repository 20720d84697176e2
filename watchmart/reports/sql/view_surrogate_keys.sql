-- uses: stack_monthly_views
SELECT DISTINCT
    user_id, content_name, screen_name, report_month,
    md5(list_aggregate([ifnull(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], 'string_agg', '-'))
        AS view_key,
    md5(list_aggregate([ifnull(part, '') FOR part IN parts], 'string_agg', '-')) AS legacy_key
FROM (SELECT *, [user_id, content_name, screen_name, report_month::VARCHAR] AS parts FROM stack_monthly_views)
