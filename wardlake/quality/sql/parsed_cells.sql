-- One row per cell of the parsed rows, with the id of its row and its value as text.
-- uses: parsed_patients, parsed_encounters, parsed_observations
SELECT 'patients' AS entity, *
FROM (SELECT patient_id AS record_id, COLUMNS(*)::VARCHAR FROM parsed_patients)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'encounters', *
FROM (SELECT encounter_id AS record_id, COLUMNS(*)::VARCHAR FROM parsed_encounters)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'observations', *
FROM (SELECT observation_id AS record_id, COLUMNS(*)::VARCHAR FROM parsed_observations)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
