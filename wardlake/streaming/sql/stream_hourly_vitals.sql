-- uses: parsed_observations
SELECT
    date_trunc('hour', effective_time) AS hour_start,
    observation_code,
    unit,
    count(*) AS readings,
    count(*) FILTER (abnormal_flag) AS abnormal_readings,
    min(observation_value) AS min_value,
    avg(observation_value) AS avg_value,
    max(observation_value) AS max_value
FROM parsed_observations
WHERE observation_id IS NOT NULL AND patient_id IS NOT NULL
    AND landed_at BETWEEN effective_time AND effective_time + INTERVAL 168 HOURS
GROUP BY ALL
