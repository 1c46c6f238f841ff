-- uses: stream_clean_observations
WITH readings AS (
    SELECT *, effective_time > INTERVAL 30 MINUTES + lag(effective_time) OVER (
        PARTITION BY patient_id ORDER BY effective_time
    ) AS after_silence
    FROM stream_clean_observations
    WHERE effective_time IS NOT NULL
)
SELECT
    patient_id,
    min(effective_time) AS session_start,
    max(effective_time) AS session_end,
    count(*) AS readings,
    count(*) FILTER (abnormal_flag) AS abnormal_readings
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY patient_id ORDER BY effective_time) AS silences
    FROM readings
)
GROUP BY patient_id, silences
