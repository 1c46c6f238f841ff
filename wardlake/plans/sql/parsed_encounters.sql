-- Every delivered encounter row, trimmed and typed.
SELECT * REPLACE (
    try_cast(
        regexp_extract(admit_time, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$') AS TIMESTAMP
    ) AS admit_time,
    try_cast(
        regexp_extract(discharge_time, '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$') AS TIMESTAMP
    ) AS discharge_time
)
FROM (
    SELECT trim(nullif(COLUMNS(* EXCLUDE (source_file, landed_at)), ''), ' ') AS '\0', source_file, landed_at
    FROM raw_encounters
)
