-- The silver observations as they stood before the default cutoff of the refresh jobs.
-- uses: parsed_observations
SELECT * EXCLUDE (source_file, landed_at)
FROM parsed_observations
WHERE landed_at < '2026-06-24'
QUALIFY observation_id IS NOT NULL AND patient_id IS NOT NULL AND row_number() OVER (
    PARTITION BY observation_id
    ORDER BY patient_id, encounter_id, observation_code, observation_value, unit, effective_time, abnormal_flag
) = 1
