-- uses: clean_encounters, clean_observations
SELECT
    observation_id,
    reading.patient_id,
    count(stay.encounter_id) AS candidate_count,
    IF(candidate_count = 1, min(stay.encounter_id), NULL) AS matched_encounter_id
FROM (FROM clean_observations ANTI JOIN clean_encounters USING (encounter_id)) AS reading
LEFT JOIN clean_encounters AS stay
    ON stay.patient_id = reading.patient_id AND effective_time BETWEEN admit_time AND discharge_time
GROUP BY observation_id, reading.patient_id
