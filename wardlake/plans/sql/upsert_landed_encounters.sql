-- uses: clean_encounters, delivered_records
WITH changes AS (
    SELECT
        trim(nullif(fields[list_position(header, 'encounter_id')], ''), ' ') AS encounter_id,
        trim(nullif(fields[list_position(header, 'patient_id')], ''), ' ') AS patient_id,
        trim(nullif(fields[list_position(header, 'provider_id')], ''), ' ') AS provider_id,
        trim(nullif(fields[list_position(header, 'encounter_type')], ''), ' ') AS encounter_type,
        try_cast(regexp_extract(fields[list_position(header, 'admit_time')], iso, 1) AS TIMESTAMP) AS admit_time,
        try_cast(regexp_extract(fields[list_position(header, 'discharge_time')], iso, 1) AS TIMESTAMP)
            AS discharge_time,
        trim(nullif(fields[list_position(header, 'hospital_unit')], ''), ' ') AS hospital_unit
    FROM (
        SELECT *, '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?) *$' AS iso FROM delivered_records
    )
    WHERE file_path LIKE 'encounters%' AND len(fields) = len(header)
        AND encounter_id IS NOT NULL AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY landed_at DESC, file_id DESC, record_number DESC) = 1
),
differing AS (FROM changes EXCEPT FROM clean_encounters)
SELECT *, IF(encounter_id IN (SELECT encounter_id FROM clean_encounters), 'updated', 'inserted') AS change
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM clean_encounters ANTI JOIN differing USING (encounter_id)
