-- uses: clean_encounters
SELECT
    from_unit,
    to_unit,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_unit) AS share,
    avg(IF(gap < 0, 0, gap)) / 3.6e9 AS avg_gap_hours
FROM (
    SELECT
        hospital_unit AS from_unit,
        lead(hospital_unit) OVER stays AS to_unit,
        date_diff('microsecond', discharge_time, lead(admit_time) OVER stays) AS gap
    FROM clean_encounters
    WHERE admit_time IS NOT NULL AND hospital_unit IS NOT NULL
    WINDOW stays AS (PARTITION BY patient_id ORDER BY admit_time, encounter_id)
)
WHERE to_unit IS NOT NULL
GROUP BY from_unit, to_unit
