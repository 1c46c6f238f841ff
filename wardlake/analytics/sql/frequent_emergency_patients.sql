-- uses: clean_encounters
SELECT
    patient_id,
    max(visits) AS peak_visits,
    first(admit_time ORDER BY visits DESC, admit_time) AS peak_start,
    count(*) AS total_visits
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY patient_id ORDER BY epoch_us(admit_time) RANGE BETWEEN CURRENT ROW AND 2591999999999 FOLLOWING
    ) AS visits
    FROM clean_encounters
    WHERE encounter_type = 'emergency' AND admit_time IS NOT NULL
)
GROUP BY patient_id
HAVING peak_visits >= 3
