-- uses: clean_observations
WITH readings AS (
    SELECT *, coalesce(
        observation_value > 120 AND lag(observation_value) OVER series > 120
            AND effective_time <= lag(effective_time) OVER series + INTERVAL 6 HOURS,
        false
    ) AS continues
    FROM clean_observations
    WHERE observation_code = 'heart_rate' AND effective_time IS NOT NULL AND observation_value BETWEEN 0 AND 300
    WINDOW series AS (PARTITION BY patient_id ORDER BY effective_time, observation_id)
)
SELECT
    first(observation_id ORDER BY effective_time, observation_id) AS first_observation_id,
    patient_id,
    min(effective_time) AS started_at,
    max(effective_time) AS ended_at,
    count(*) AS readings,
    max(observation_value) AS peak_value
FROM (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY patient_id ORDER BY effective_time, observation_id) AS spell
    FROM readings
)
GROUP BY patient_id, spell
HAVING count(*) >= 3
