-- The data records of the newest delivery of each top-level CSV file, beside their header.
-- uses: landed_records
SELECT files.file_id, file_path, landed_at, records.record_number, records.fields, headers.fields AS header
FROM (
    SELECT * FROM landing_files
    WHERE NOT contains(file_path, '/') AND file_path LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
) AS files
JOIN landed_records AS headers ON headers.file_id = files.file_id AND headers.record_number = 0
JOIN landed_records AS records ON records.file_id = files.file_id AND records.record_number > 0
