-- uses: clean_observations
WITH hours AS (
    SELECT
        encounter_id,
        date_trunc('hour', effective_time) AS measured_hour,
        count(*) AS measured,
        avg(observation_value) AS heart_rate,
        lead(measured_hour) OVER (PARTITION BY encounter_id ORDER BY measured_hour) AS next_hour
    FROM clean_observations
    WHERE observation_code = 'heart_rate' AND encounter_id IS NOT NULL AND effective_time IS NOT NULL
        AND observation_value BETWEEN 0 AND 300
    GROUP BY encounter_id, measured_hour
)
SELECT
    encounter_id,
    measured_hour + to_hours(hours_stale) AS hour_start,
    IF(hours_stale = 0, measured, 0) AS readings,
    heart_rate,
    hours_stale
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS hours_stale FROM hours)
WHERE hours_stale = 0 OR hour_start < next_hour
