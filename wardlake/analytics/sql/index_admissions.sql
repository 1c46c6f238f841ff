-- Walks through each patient's stays one by one.
-- uses: clean_encounters
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id) AS place
    FROM clean_encounters
    WHERE encounter_type = 'inpatient' AND admit_time <= discharge_time
),
walk AS (
    SELECT
        encounter_id, patient_id, true AS is_index, encounter_id AS index_encounter_id, 1 AS index_number, place,
        discharge_time + INTERVAL 720 HOURS AS period_end
    FROM stays
    WHERE place = 1
    UNION ALL
    SELECT
        stays.encounter_id,
        stays.patient_id,
        admit_time > period_end,
        IF(admit_time > period_end, stays.encounter_id, index_encounter_id),
        IF(admit_time > period_end, index_number + 1, index_number),
        stays.place,
        IF(admit_time > period_end, discharge_time + INTERVAL 720 HOURS, period_end)
    FROM walk
    JOIN stays ON stays.patient_id = walk.patient_id AND stays.place = walk.place + 1
)
SELECT * EXCLUDE (place, period_end) FROM walk
