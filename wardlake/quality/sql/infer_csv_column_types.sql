-- uses: raw_cells
SELECT
    entity,
    source_file,
    column_name,
    count(text) AS value_count,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (regexp_full_match(text, '[+-]?\d+')) THEN 'integer'
        WHEN count(*) FILTER (
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        ) THEN 'double'
        WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN count(try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE)) THEN 'date'
        WHEN count(try_cast(
            regexp_extract(text, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$') AS TIMESTAMP
        )) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT *, nullif(trim(value, ' '), '') AS text FROM raw_cells)
GROUP BY entity, source_file, column_name
