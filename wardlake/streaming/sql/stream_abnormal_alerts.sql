-- uses: parsed_encounters, parsed_observations
SELECT DISTINCT observation_id, encounter_id, patient_id, provider_id, effective_time
FROM parsed_observations
JOIN parsed_encounters USING (encounter_id, patient_id)
WHERE observation_id IS NOT NULL AND abnormal_flag AND provider_id IS NOT NULL
    AND effective_time BETWEEN admit_time AND admit_time + INTERVAL 24 HOURS
