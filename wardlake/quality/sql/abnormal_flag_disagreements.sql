-- uses: clean_observations
SELECT
    observation_id, patient_id, observation_code, observation_value, abnormal_flag,
    coalesce(observation_code = 'heart_rate' AND observation_value > 120, false) AS rule_flag
FROM clean_observations
WHERE abnormal_flag IS NULL OR abnormal_flag <> rule_flag
