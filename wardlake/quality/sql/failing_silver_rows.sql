-- Cleaning leaves no null id or patient id, so only three expectations can reject a silver row.
-- uses: clean_encounters, clean_observations
SELECT
    'encounters' AS entity, encounter_id AS record_id, patient_id,
    'provider_id' AS column_name, 'not_null' AS expectation
FROM clean_encounters
WHERE provider_id IS NULL
UNION ALL
SELECT 'encounters', encounter_id, patient_id, 'admit_time', 'time_order'
FROM clean_encounters
WHERE admit_time > discharge_time
UNION ALL
SELECT 'observations', observation_id, patient_id, 'observation_value', 'between'
FROM clean_observations
WHERE observation_value NOT BETWEEN 0 AND 300
