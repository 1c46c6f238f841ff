-- uses: raw_cells
WITH formats (column_name, letters, width) AS (
    VALUES ('patient_id', 'P', 6), ('encounter_id', 'E', 7), ('provider_id', 'DR', 4), ('observation_id', 'O', 8)
),
found AS (
    SELECT
        column_name AS id_column,
        trim(value, ' ') AS found_id,
        upper(regexp_replace(value, '[^A-Za-z0-9]', '', 'g')) AS bare,
        ltrim(regexp_extract(bare, '\d+$'), '0') AS digits,
        CASE WHEN regexp_full_match(bare, '(' || letters || ')?\d+')
            THEN letters || lpad(digits, greatest(width, length(digits))::INT, '0')
        END AS proper_id
    FROM raw_cells
    JOIN formats USING (column_name)
    WHERE value <> ''
)
SELECT id_column, found_id, proper_id, count(*) AS occurrences
FROM found
WHERE proper_id IS DISTINCT FROM found_id
GROUP BY ALL
