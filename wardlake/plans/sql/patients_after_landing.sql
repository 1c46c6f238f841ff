-- The raw patients once the landed files have replaced the rows of their names.
-- uses: delivered_records
FROM raw_patients WHERE source_file NOT IN (SELECT file_path FROM landing_files WHERE NOT contains(file_path, '/'))
UNION ALL
SELECT
    fields[list_position(header, 'patient_id')],
    fields[list_position(header, 'given_name')],
    fields[list_position(header, 'family_name')],
    fields[list_position(header, 'gender')],
    fields[list_position(header, 'birth_date')],
    fields[list_position(header, 'city')],
    fields[list_position(header, 'source_system')],
    file_path,
    landed_at
FROM delivered_records
WHERE file_path LIKE 'patients%' AND len(fields) = len(header)
