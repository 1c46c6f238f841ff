-- uses: clean_observations
SELECT
    observation_id,
    observation_value,
    count(*) OVER day_before AS baseline_count,
    avg(observation_value) OVER day_before AS baseline_mean
FROM clean_observations
WHERE observation_code IS NOT NULL AND unit IS NOT NULL AND effective_time IS NOT NULL
    AND observation_value BETWEEN 0 AND 300
WINDOW day_before AS (
    PARTITION BY patient_id, observation_code, unit ORDER BY effective_time
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
