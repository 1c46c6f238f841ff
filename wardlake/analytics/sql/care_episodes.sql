-- uses: clean_encounters
WITH stays AS (
    SELECT *, admit_time > INTERVAL 6 HOURS + max(discharge_time) OVER (
        PARTITION BY patient_id ORDER BY admit_time, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM clean_encounters
    WHERE admit_time <= discharge_time
)
SELECT
    first(encounter_id ORDER BY admit_time, encounter_id) AS first_encounter_id,
    patient_id,
    min(admit_time) AS episode_start,
    max(discharge_time) AS episode_end,
    count(*) AS encounters,
    count(DISTINCT provider_id) AS providers
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id) AS episode
    FROM stays
)
GROUP BY patient_id, episode
