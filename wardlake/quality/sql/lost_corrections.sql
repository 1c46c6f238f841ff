-- uses: entity_columns, parsed_versions
WITH choices AS (
    SELECT
        entity,
        record_id,
        max(landed_at) AS corrected_at,
        first(cells ORDER BY version) AS kept,
        first(cells ORDER BY landed_at DESC, version) AS latest
    FROM parsed_versions
    WHERE record_id IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT entity, record_id, corrected_at, string_agg(column_name, ',' ORDER BY position) AS outdated_columns
FROM choices
JOIN entity_columns USING (entity)
WHERE kept[position] IS DISTINCT FROM latest[position]
GROUP BY ALL
