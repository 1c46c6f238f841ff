-- The raw encounters once the landed files have replaced the rows of their names.
-- uses: delivered_records
FROM raw_encounters WHERE source_file NOT IN (SELECT file_path FROM landing_files WHERE NOT contains(file_path, '/'))
UNION ALL
SELECT
    fields[list_position(header, 'encounter_id')],
    fields[list_position(header, 'patient_id')],
    fields[list_position(header, 'provider_id')],
    fields[list_position(header, 'encounter_type')],
    fields[list_position(header, 'admit_time')],
    fields[list_position(header, 'discharge_time')],
    fields[list_position(header, 'hospital_unit')],
    file_path,
    landed_at
FROM delivered_records
WHERE file_path LIKE 'encounters%' AND len(fields) = len(header)
