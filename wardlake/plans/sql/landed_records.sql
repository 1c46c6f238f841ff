-- Every CSV record of every landed file as a list of fields. The header has record number 0.
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_number,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1) AS line, regexp_replace(unnest(lines), '\r?\n$', '') AS record
    FROM (
        SELECT
            file_id,
            regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?') AS lines
        FROM landing_files
    )
)
WHERE trim(record, ' ') <> ''
