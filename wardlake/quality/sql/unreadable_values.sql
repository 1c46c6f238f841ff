-- uses: raw_cells
SELECT
    entity,
    column_name,
    regexp_replace(regexp_replace(text, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g') AS pattern,
    count(*) AS occurrences,
    count(DISTINCT source_file) AS files,
    min(text) AS example,
    max(landed_at) AS last_landed_at
FROM (SELECT *, trim(value, ' ') AS text FROM raw_cells)
WHERE text != '' AND CASE
    WHEN column_name = 'birth_date'
        THEN try_cast(regexp_extract(text, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) IS NULL
    WHEN column_name LIKE '%time'
        THEN try_cast(
            regexp_extract(text, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$') AS TIMESTAMP
        ) IS NULL
    WHEN column_name = 'observation_value'
        THEN isfinite(try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) IS NOT TRUE
    WHEN column_name = 'abnormal_flag'
        THEN lower(text) NOT IN ('true', 'false')
END
GROUP BY ALL
