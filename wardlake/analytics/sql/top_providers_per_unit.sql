-- uses: clean_encounters
SELECT
    hospital_unit,
    date_trunc('month', admit_time)::DATE AS month_start,
    (row_number() OVER (PARTITION BY hospital_unit, month_start ORDER BY count(*) DESC, provider_id))::INT AS place,
    provider_id,
    count(*) AS encounters,
    count(*) / sum(count(*)) OVER (PARTITION BY hospital_unit, month_start) AS share
FROM clean_encounters
WHERE provider_id IS NOT NULL AND hospital_unit IS NOT NULL AND admit_time IS NOT NULL
GROUP BY hospital_unit, month_start, provider_id
QUALIFY place <= 10
