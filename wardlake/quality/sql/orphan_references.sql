-- uses: clean_patients, clean_encounters, clean_observations
SELECT relation, missing_id, count(*) AS orphan_rows, min(seen_at) AS first_time, max(seen_at) AS last_time
FROM (
    SELECT 'encounters.patient_id' AS relation, patient_id AS missing_id, admit_time AS seen_at
    FROM clean_encounters ANTI JOIN clean_patients USING (patient_id)
    UNION ALL
    SELECT 'observations.patient_id', patient_id, effective_time
    FROM clean_observations ANTI JOIN clean_patients USING (patient_id)
    UNION ALL
    SELECT 'observations.encounter_id', encounter_id, effective_time
    FROM clean_observations ANTI JOIN clean_encounters USING (encounter_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
