-- uses: clean_observations, standardize_temperatures
WITH readings AS (
    SELECT encounter_id, effective_time, observation_code,
    max(CASE observation_code || ' in ' || IF(celsius IS NULL, unit, 'C')
        WHEN 'heart_rate in bpm' THEN CASE
            WHEN x > 130 OR x <= 40 THEN 3 WHEN x > 110 THEN 2 WHEN x > 90 OR x <= 50 THEN 1 ELSE 0 END
        WHEN 'spo2 in %' THEN CASE WHEN x > 95 THEN 0 WHEN x > 93 THEN 1 WHEN x > 91 THEN 2 ELSE 3 END
        WHEN 'temperature in C' THEN CASE
            WHEN celsius <= 35 THEN 3 WHEN celsius > 39 THEN 2 WHEN celsius > 38 OR celsius <= 36 THEN 1 ELSE 0 END
        WHEN 'resp_rate in breaths/min' THEN CASE
            WHEN x > 24 OR x <= 8 THEN 3 WHEN x > 20 THEN 2 WHEN x <= 11 THEN 1 ELSE 0 END
    END) AS points
    FROM (SELECT *, observation_value AS x FROM clean_observations)
    LEFT JOIN (SELECT observation_id, celsius FROM standardize_temperatures) USING (observation_id)
    WHERE encounter_id IS NOT NULL AND effective_time IS NOT NULL AND x > 0 AND x <= 300
    GROUP BY ALL
    HAVING points IS NOT NULL
),
valid_points AS (
    SELECT encounter_id, now.effective_time, past.observation_code, arg_max(past.points, past.effective_time) AS points
    FROM (SELECT DISTINCT encounter_id, effective_time FROM readings) AS now
    JOIN readings AS past USING (encounter_id)
    WHERE past.effective_time BETWEEN now.effective_time - INTERVAL 4 HOURS AND now.effective_time
    GROUP BY ALL
)
SELECT
    encounter_id,
    count(*) AS assessments,
    max(score) AS peak_score,
    arg_max(score, effective_time) AS last_score,
    min(effective_time) FILTER (score >= 5 OR red) AS first_alert_at
FROM (SELECT encounter_id, effective_time, sum(points)::INT AS score FROM valid_points GROUP BY ALL)
JOIN (SELECT encounter_id, effective_time, bool_or(points = 3) AS red FROM readings GROUP BY ALL)
    USING (encounter_id, effective_time)
GROUP BY encounter_id
