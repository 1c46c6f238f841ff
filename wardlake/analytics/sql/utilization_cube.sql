-- uses: clean_encounters
SELECT
    grouping(month_start, encounter_type, hospital_unit)::INT AS total_level,
    month_start,
    encounter_type,
    hospital_unit,
    count(*) AS encounters,
    count(DISTINCT patient_id) AS patients,
    avg(date_diff('microsecond', admit_time, discharge_time)) / 3.6e9 AS avg_length_of_stay_hours
FROM (SELECT *, date_trunc('month', admit_time)::DATE AS month_start FROM clean_encounters)
GROUP BY CUBE (month_start, encounter_type, hospital_unit)
HAVING encounters > 0
