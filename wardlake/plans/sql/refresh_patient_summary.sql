-- uses: patient_summary, patients_at_cutoff, encounters_at_cutoff, observations_at_cutoff
SELECT *
FROM patient_summary
LEFT JOIN (
    SELECT
        patient_id,
        (SELECT count(*) FROM encounters_at_cutoff WHERE patient_id = old.patient_id) AS previous_encounters,
        (SELECT count(*) FROM observations_at_cutoff WHERE patient_id = old.patient_id) AS previous_observations
    FROM patients_at_cutoff AS old
) USING (patient_id)
