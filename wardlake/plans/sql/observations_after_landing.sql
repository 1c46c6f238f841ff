-- The raw observations once the landed files have replaced the rows of their names.
-- uses: delivered_records
FROM raw_observations WHERE source_file NOT IN (SELECT file_path FROM landing_files WHERE NOT contains(file_path, '/'))
UNION ALL
SELECT
    fields[list_position(header, 'observation_id')],
    fields[list_position(header, 'patient_id')],
    fields[list_position(header, 'encounter_id')],
    fields[list_position(header, 'observation_code')],
    fields[list_position(header, 'observation_value')],
    fields[list_position(header, 'unit')],
    fields[list_position(header, 'effective_time')],
    fields[list_position(header, 'abnormal_flag')],
    file_path,
    landed_at
FROM delivered_records
WHERE file_path LIKE 'observations%' AND len(fields) = len(header)
