-- uses: clean_encounters, clean_observations
SELECT
    encounter_id,
    stay.patient_id,
    count(observation_id) AS observation_count,
    count(*) FILTER (abnormal_flag) AS abnormal_count,
    avg(plausible) FILTER (observation_code = 'heart_rate') AS avg_heart_rate,
    min(plausible) FILTER (observation_code = 'spo2') AS min_spo2,
    max(plausible) FILTER (observation_code = 'temperature' AND unit = 'C') AS max_temperature,
    avg(plausible) FILTER (observation_code = 'resp_rate') AS avg_resp_rate
FROM clean_encounters AS stay
LEFT JOIN (
    SELECT *, IF(observation_value BETWEEN 0 AND 300, observation_value, NULL) AS plausible FROM clean_observations
) USING (encounter_id)
GROUP BY ALL
