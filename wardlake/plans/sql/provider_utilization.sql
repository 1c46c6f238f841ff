-- uses: clean_encounters
SELECT
    provider_id,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS total_patients_served,
    count(*) FILTER (encounter_type = 'inpatient') AS inpatient_encounters,
    count(*) FILTER (encounter_type = 'outpatient') AS outpatient_encounters,
    count(*) FILTER (encounter_type = 'emergency') AS emergency_encounters,
    avg(date_diff('microsecond', admit_time, discharge_time)) / 3.6e9 AS avg_length_of_stay_hours
FROM clean_encounters
GROUP BY provider_id
HAVING provider_id IS NOT NULL
