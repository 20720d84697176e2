-- uses: distinct_sessions
SELECT
    session_id,
    regexp_extract(regexp_replace(landing_url, '(android-app|https?)://', '', 'g'), '^[^/?]*') AS url_host,
    CASE
        WHEN contains(bare, '/') THEN split_part(bare[instr(bare, '/') + 1:], '?', 1)
        WHEN contains(bare, '?') THEN ''
    END AS url_path,
    nullif(regexp_extract(landing_url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source,
    nullif(regexp_extract(landing_url, '[?&]utm_medium=([^&]*)', 1), '') AS utm_medium
FROM (SELECT *, regexp_replace(landing_url, 'https?://', '', 'g') AS bare FROM distinct_sessions)
