-- uses: parsed_encounters
SELECT * EXCLUDE (source_file, landed_at)
FROM parsed_encounters
QUALIFY encounter_id IS NOT NULL AND patient_id IS NOT NULL AND row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY patient_id, provider_id, encounter_type, admit_time, discharge_time, hospital_unit
) = 1
