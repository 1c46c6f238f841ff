-- uses: clean_patients, clean_encounters, clean_observations
WITH coarser AS (
    SELECT * REPLACE (IF(count(*) OVER (PARTITION BY gender, birth_decade, city) >= 5, city, NULL) AS city)
    FROM (SELECT patient_id, gender, (year(birth_date) // 10 * 10)::INT AS birth_decade, city FROM clean_patients)
),
people AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY gender, birth_decade, city) >= 5 AS shown,
        to_days((1 + ('0x' || sha256('study-1:shift:' || patient_id)[:8])::BIGINT % 365)::INT) AS shift
    FROM coarser
)
SELECT
    sha256('study-1:id:' || encounter_id) AS encounter_key,
    sha256('study-1:id:' || patient_id) AS patient_key,
    sha256('study-1:id:' || provider_id) AS provider_key,
    encounter_type,
    admit_time - shift AS admit_time,
    discharge_time - shift AS discharge_time,
    hospital_unit,
    IF(shown, gender, NULL) AS gender,
    IF(shown, birth_decade, NULL) AS birth_decade,
    IF(shown, city, NULL) AS city,
    count(observation_id) AS observations,
    max(effective_time - shift) AS last_observed
FROM clean_encounters
JOIN people USING (patient_id)
LEFT JOIN clean_observations USING (encounter_id, patient_id)
GROUP BY ALL
