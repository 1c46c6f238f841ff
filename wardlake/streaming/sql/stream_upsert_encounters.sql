-- uses: parsed_encounters
SELECT * EXCLUDE (source_file), min(landed_at) OVER (PARTITION BY encounter_id) AS first_landed_at
FROM parsed_encounters
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY landed_at DESC, patient_id, provider_id, encounter_type, admit_time, discharge_time, hospital_unit
) = 1
