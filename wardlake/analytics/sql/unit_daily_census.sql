-- uses: clean_encounters
WITH stays AS (FROM clean_encounters WHERE hospital_unit IS NOT NULL AND admit_time < discharge_time),
days AS (
    SELECT
        hospital_unit,
        unnest(generate_series(min(admit_time)::DATE, max(discharge_time)::DATE, INTERVAL 1 DAY)) AS day_start
    FROM stays
    GROUP BY hospital_unit
),
levels AS (
    SELECT hospital_unit, instant, sum(change) OVER (PARTITION BY hospital_unit ORDER BY instant) AS present
    FROM (SELECT hospital_unit, unnest([admit_time, discharge_time]) AS instant, unnest([1, -1]) AS change FROM stays)
),
peaks AS (SELECT hospital_unit, date_trunc('day', instant) AS day_start, max(present) AS peak FROM levels GROUP BY ALL)
SELECT
    days.hospital_unit,
    day_start::DATE AS census_day,
    count(*) FILTER (admit_time::DATE = day_start) AS admissions,
    count(*) FILTER (discharge_time::DATE = day_start) AS discharges,
    count(*) FILTER (admit_time <= day_start AND day_start < discharge_time) AS midnight_census,
    greatest(midnight_census, max(peak))::BIGINT AS peak_census,
    coalesce(sum(
        date_diff('microsecond', greatest(admit_time, day_start), least(discharge_time, day_start + INTERVAL 1 DAY))
    ) FILTER (encounter_id IS NOT NULL), 0) / 3.6e9 AS occupied_hours
FROM days
LEFT JOIN peaks USING (hospital_unit, day_start)
LEFT JOIN stays ON stays.hospital_unit = days.hospital_unit AND day_start BETWEEN admit_time::DATE AND discharge_time
GROUP BY days.hospital_unit, day_start
