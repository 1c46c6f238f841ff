-- uses: clean_encounters
WITH visits AS (
    SELECT
        provider_id,
        patient_id,
        date_trunc('month', admit_time)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY provider_id, patient_id) AS first_month
    FROM clean_encounters
    WHERE provider_id IS NOT NULL AND admit_time IS NOT NULL
),
months AS (
    SELECT
        provider_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM visits
    GROUP BY provider_id
)
SELECT
    provider_id,
    month_start,
    count(patient_id) AS encounters,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (month_start = first_month) AS new_patients,
    encounters - lag(encounters) OVER by_month AS encounter_change,
    (sum(encounters) OVER by_month)::BIGINT AS encounters_to_date
FROM months
LEFT JOIN visits USING (provider_id, month_start)
GROUP BY provider_id, month_start
WINDOW by_month AS (PARTITION BY provider_id ORDER BY month_start)
