SELECT
    _id,
    try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS log_date,
    _source.contract AS contract,
    _source.mac AS mac_address,
    _source.appname AS app_name,
    _source.totalduration AS total_duration
FROM log_content
