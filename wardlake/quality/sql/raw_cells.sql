-- One row per delivered field of the raw tables.
SELECT 'patients' AS entity, source_file, landed_at, column_name, value
FROM raw_patients UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
UNION ALL
SELECT 'encounters', source_file, landed_at, column_name, value
FROM raw_encounters UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
UNION ALL
SELECT 'observations', source_file, landed_at, column_name, value
FROM raw_observations UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
