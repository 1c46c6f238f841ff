-- uses: landed_records
WITH layouts (entity, expected) AS (
    VALUES
        ('patients', ['patient_id', 'given_name', 'family_name', 'gender', 'birth_date', 'city', 'source_system']),
        ('encounters', [
            'encounter_id', 'patient_id', 'provider_id', 'encounter_type', 'admit_time', 'discharge_time',
            'hospital_unit'
        ]),
        ('observations', [
            'observation_id', 'patient_id', 'encounter_id', 'observation_code', 'observation_value', 'unit',
            'effective_time', 'abnormal_flag'
        ])
),
headers AS (
    SELECT
        file_id, file_path, entity, expected, coalesce(fields, []) AS header,
        [list_position(header, name) FOR name IN expected IF list_contains(header, name)] AS places
    FROM landing_files
    JOIN layouts ON starts_with(file_path, entity) AND file_path LIKE '%.csv' AND NOT contains(file_path, '/')
    LEFT JOIN (FROM landed_records WHERE record_number = 0) USING (file_id)
)
SELECT
    file_id,
    file_path,
    entity,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN header IF NOT list_contains(expected, name)], ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered
FROM headers
WHERE header <> expected
