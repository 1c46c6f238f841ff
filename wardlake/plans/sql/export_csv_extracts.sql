-- uses: clean_encounters
SELECT
    nullif(encounter_id, '') AS encounter_id,
    nullif(patient_id, '') AS patient_id,
    nullif(provider_id, '') AS provider_id,
    nullif(encounter_type, '') AS encounter_type,
    replace(strftime(admit_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS admit_time,
    replace(strftime(discharge_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS discharge_time,
    nullif(hospital_unit, '') AS hospital_unit
FROM clean_encounters
