-- uses: clean_encounters
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT
        patient_id,
        hospital_unit,
        row_number() OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id) AS place
    FROM clean_encounters
    WHERE admit_time IS NOT NULL AND hospital_unit IS NOT NULL
),
followed AS (
    SELECT patient_id, [hospital_unit] AS units, min(place) AS reached FROM stays GROUP BY ALL
    UNION ALL
    SELECT patient_id, list_append(units, hospital_unit), min(place)
    FROM followed
    JOIN stays USING (patient_id)
    WHERE place > reached AND len(units) < 4
    GROUP BY ALL
)
SELECT
    units[1] AS unit_1,
    units[2] AS unit_2,
    units[3] AS unit_3,
    units[4] AS unit_4,
    count(*) AS patients,
    count(*) / (SELECT count(DISTINCT patient_id) FROM stays) AS support
FROM followed
WHERE len(units) > 1
GROUP BY units
HAVING count(*) * 100 >= (SELECT count(DISTINCT patient_id) FROM stays)
