-- uses: clean_encounters
WITH peers AS (
    SELECT
        encounter_type, hospital_unit, list_sort(list(date_diff('microsecond', admit_time, discharge_time))) AS lengths
    FROM clean_encounters
    WHERE admit_time <= discharge_time
    GROUP BY ALL
)
SELECT
    encounter_id,
    admit_time,
    coalesce(len(lengths), 0) AS peer_count,
    (lengths[(peer_count + 1) // 2] + 3599999999) // 3600000000 AS typical_hours,
    admit_time + to_hours(typical_hours) AS expected_discharge_time
FROM clean_encounters AS stay
LEFT JOIN peers
    ON peers.encounter_type IS NOT DISTINCT FROM stay.encounter_type
    AND peers.hospital_unit IS NOT DISTINCT FROM stay.hospital_unit
WHERE admit_time IS NOT NULL AND discharge_time IS NULL
