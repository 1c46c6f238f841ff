-- uses: clean_encounters
WITH visits AS (
    SELECT *, date_trunc('month', min(admit_time) OVER (PARTITION BY patient_id))::DATE AS cohort_month
    FROM clean_encounters
    WHERE admit_time IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, admit_time::DATE)::INT AS months_later,
    cohort_size,
    count(DISTINCT patient_id) AS active_patients,
    active_patients / cohort_size AS return_rate
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
