-- One row per cell of the silver tables, with its value as text.
-- uses: clean_patients, clean_encounters, clean_observations
SELECT 'patients' AS entity, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_patients) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'encounters', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_encounters) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'observations', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_observations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
