-- uses: parsed_observations
SELECT
    landing_day,
    count(*) AS arrivals,
    count(*) FILTER (delay > 48) AS late_arrivals,
    count(*) FILTER (delay < 0) AS future_dated,
    list(delay ORDER BY delay)[(arrivals + 1) // 2] AS median_delay_hours,
    list(delay ORDER BY delay)[(95 * arrivals + 99) // 100] AS p95_delay_hours,
    max(delay) AS max_delay_hours
FROM (
    SELECT landed_at::DATE AS landing_day, date_diff('microsecond', effective_time, landed_at) / 3.6e9 AS delay
    FROM parsed_observations
    WHERE observation_id IS NOT NULL AND effective_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY landed_at, effective_time) = 1
)
GROUP BY landing_day
