-- uses: parsed_patients
SELECT * EXCLUDE (source_file, landed_at)
FROM parsed_patients
QUALIFY patient_id IS NOT NULL AND row_number() OVER (
    PARTITION BY patient_id ORDER BY given_name, family_name, gender, birth_date, city, source_system
) = 1
