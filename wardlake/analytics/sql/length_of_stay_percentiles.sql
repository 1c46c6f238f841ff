-- uses: clean_encounters
SELECT
    encounter_type,
    hospital_unit,
    count(*) AS stays,
    avg(length) AS mean_hours,
    quantile_cont(length, 0.5) AS p50_hours,
    quantile_cont(length, 0.9) AS p90_hours,
    quantile_cont(length, 0.99) AS p99_hours,
    max(length) AS max_hours
FROM (SELECT *, date_diff('microsecond', admit_time, discharge_time) / 3.6e9 AS length FROM clean_encounters)
WHERE length >= 0
GROUP BY ALL
