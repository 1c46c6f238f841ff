-- uses: clean_observations
SELECT
    patient_id,
    observation_code,
    row_number() OVER series AS readings,
    observation_id,
    effective_time,
    observation_value,
    unit,
    lag(effective_time) OVER series AS previous_time,
    lag(observation_value) OVER series AS previous_value
FROM clean_observations
WHERE observation_code IS NOT NULL AND observation_value IS NOT NULL AND effective_time IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, observation_code ORDER BY effective_time, observation_id)
QUALIFY lead(observation_id) OVER series IS NULL
