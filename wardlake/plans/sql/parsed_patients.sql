-- Every delivered patient row, trimmed and typed.
SELECT * REPLACE (
    try_cast(regexp_extract(birth_date, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS birth_date
)
FROM (
    SELECT trim(nullif(COLUMNS(* EXCLUDE (source_file, landed_at)), ''), ' ') AS '\0', source_file, landed_at
    FROM raw_patients
)
