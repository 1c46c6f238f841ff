-- uses: clean_encounters, patient_history
SELECT encounter_id, stay.patient_id, admit_time, version, family_name, city, source_system
FROM clean_encounters AS stay
LEFT JOIN patient_history AS history
    ON history.patient_id = stay.patient_id
    AND admit_time >= IF(version = 1, '-infinity'::TIMESTAMP, valid_from)
    AND admit_time < coalesce(valid_to, 'infinity'::TIMESTAMP)
