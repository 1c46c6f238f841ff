-- uses: clean_encounters, clean_observations
SELECT
    * EXCLUDE (kind_order),
    row_number() OVER timeline AS position,
    date_diff('microsecond', lag(event_time) OVER timeline, event_time) / 1e6 AS seconds_since_previous
FROM (
    SELECT 'admit' AS event_kind, encounter_id AS event_id, patient_id, admit_time AS event_time, 1 AS kind_order
    FROM clean_encounters
    UNION ALL
    SELECT 'observation', observation_id, patient_id, effective_time, 2 FROM clean_observations
    UNION ALL
    SELECT 'discharge', encounter_id, patient_id, discharge_time, 3 FROM clean_encounters
)
WHERE event_time IS NOT NULL
WINDOW timeline AS (PARTITION BY patient_id ORDER BY event_time, kind_order, event_id)
