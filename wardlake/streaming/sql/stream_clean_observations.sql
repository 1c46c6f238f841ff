-- uses: parsed_observations
SELECT DISTINCT * EXCLUDE (source_file, landed_at)
FROM parsed_observations
WHERE observation_id IS NOT NULL AND patient_id IS NOT NULL
