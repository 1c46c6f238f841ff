-- uses: clean_encounters, clean_observations
SELECT
    observation_id,
    encounter_id,
    reading.patient_id,
    stay.patient_id AS encounter_patient_id,
    reading.patient_id <> stay.patient_id AS wrong_patient,
    coalesce(effective_time < admit_time, false) AS before_admit,
    coalesce(effective_time > discharge_time, false) AS after_discharge
FROM clean_observations AS reading
JOIN clean_encounters AS stay USING (encounter_id)
WHERE wrong_patient OR before_admit OR after_discharge
