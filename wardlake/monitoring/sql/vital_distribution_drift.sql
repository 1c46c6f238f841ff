-- uses: clean_observations
WITH readings AS (
    SELECT observation_code, unit, date_trunc('month', effective_time)::DATE AS month_start, observation_value
    FROM clean_observations
    WHERE observation_code IS NOT NULL AND unit IS NOT NULL
        AND observation_value IS NOT NULL AND effective_time IS NOT NULL
),
shares AS (
    SELECT
        *,
        count(*) FILTER (own) OVER up_to / count(*) FILTER (own) OVER whole AS share,
        count(*) FILTER (NOT own) OVER up_to / count(*) FILTER (NOT own) OVER whole AS previous_share
    FROM (
        SELECT *, true AS own FROM readings
        UNION ALL
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), false FROM readings
    )
    WINDOW
        whole AS (PARTITION BY observation_code, unit, month_start),
        up_to AS (PARTITION BY observation_code, unit, month_start ORDER BY observation_value)
)
SELECT
    observation_code,
    unit,
    month_start,
    count(*) FILTER (own) AS readings,
    count(*) FILTER (NOT own) AS previous_readings,
    max(abs(share - previous_share)) AS distance
FROM shares
GROUP BY observation_code, unit, month_start
HAVING readings > 0 AND previous_readings > 0
