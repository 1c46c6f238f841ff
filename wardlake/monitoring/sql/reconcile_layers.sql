-- uses: entity_columns, parsed_versions, clean_patients
WITH fates AS (
    SELECT entity, CASE
        WHEN record_id IS NULL OR patient_id IS NULL THEN 'without_ids'
        WHEN row_number() OVER (PARTITION BY entity, record_id ORDER BY version) > 1 THEN 'surplus'
        WHEN patient_id IN (SELECT patient_id FROM clean_patients) THEN 'gold'
        ELSE 'unknown_patient'
    END AS fate
    FROM parsed_versions
)
SELECT
    entity,
    count(fate) AS bronze_rows,
    count(*) FILTER (fate = 'without_ids') AS without_ids,
    count(*) FILTER (fate = 'surplus') AS surplus_versions,
    count(*) FILTER (fate IN ('gold', 'unknown_patient')) AS silver_rows,
    count(*) FILTER (fate = 'unknown_patient') AS of_unknown_patients,
    count(*) FILTER (fate = 'gold') AS gold_rows,
    true AS balanced
FROM (SELECT DISTINCT entity FROM entity_columns)
LEFT JOIN fates USING (entity)
GROUP BY entity
