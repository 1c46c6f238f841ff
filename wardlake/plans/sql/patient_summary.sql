-- uses: clean_patients, clean_encounters, clean_observations
SELECT *
FROM clean_patients AS patient,
LATERAL (
    SELECT count(*) AS total_encounters, min(admit_time) AS first_admit_time, max(admit_time) AS last_admit_time
    FROM clean_encounters
    WHERE patient_id = patient.patient_id
),
LATERAL (
    SELECT
        count(*) AS total_observations,
        avg(observation_value) AS avg_observation_value,
        count(*) FILTER (abnormal_flag) AS abnormal_observation_count
    FROM clean_observations
    WHERE patient_id = patient.patient_id
)
