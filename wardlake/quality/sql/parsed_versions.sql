-- Every parsed row with the rank of its content among its id's versions; version 1 is the one that cleaning keeps.
-- uses: parsed_patients, parsed_encounters, parsed_observations
SELECT
    'patients' AS entity, patient_id AS record_id, patient_id, source_file, landed_at,
    dense_rank() OVER (
        PARTITION BY patient_id ORDER BY given_name, family_name, gender, birth_date, city, source_system
    ) AS version,
    [patient_id, given_name, family_name, gender, birth_date::VARCHAR, city, source_system] AS cells
FROM parsed_patients
UNION ALL
SELECT
    'encounters', encounter_id, patient_id, source_file, landed_at,
    dense_rank() OVER (
        PARTITION BY encounter_id
        ORDER BY patient_id, provider_id, encounter_type, admit_time, discharge_time, hospital_unit
    ),
    [encounter_id, patient_id, provider_id, encounter_type, admit_time::VARCHAR, discharge_time::VARCHAR, hospital_unit]
FROM parsed_encounters
UNION ALL
SELECT
    'observations', observation_id, patient_id, source_file, landed_at,
    dense_rank() OVER (
        PARTITION BY observation_id
        ORDER BY patient_id, encounter_id, observation_code, observation_value, unit, effective_time, abnormal_flag
    ),
    [
        observation_id, patient_id, encounter_id, observation_code, observation_value::VARCHAR, unit,
        effective_time::VARCHAR, abnormal_flag::VARCHAR
    ]
FROM parsed_observations
