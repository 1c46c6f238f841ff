-- uses: parsed_versions
SELECT
    * EXCLUDE (version, cells),
    CASE
        WHEN record_id IS NULL THEN 'null_id'
        WHEN patient_id IS NULL THEN 'null_patient'
        WHEN version = 1 THEN 'repeat'
        ELSE 'conflict'
    END AS reason
FROM parsed_versions
QUALIFY record_id IS NULL OR patient_id IS NULL
    OR row_number() OVER (PARTITION BY entity, record_id ORDER BY version, landed_at, source_file) > 1
