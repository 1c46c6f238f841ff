-- Every delivered observation row, trimmed and typed.
SELECT * EXCLUDE (number) REPLACE (
    CASE WHEN isfinite(number) THEN number END AS observation_value,
    try_cast(
        regexp_extract(effective_time, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$') AS TIMESTAMP
    ) AS effective_time,
    CASE lower(abnormal_flag) WHEN 'true' THEN true WHEN 'false' THEN false END AS abnormal_flag
)
FROM (
    SELECT
        trim(nullif(COLUMNS(* EXCLUDE (source_file, landed_at)), ''), ' ') AS '\0',
        source_file,
        landed_at,
        try_cast(regexp_extract(observation_value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
            AS number
    FROM raw_observations
)
