-- uses: ingest_landing_files
SELECT
    object_path,
    count(*) OVER (PARTITION BY object_path) AS deliveries,
    file_id,
    landed_at,
    file_format,
    row_count,
    strlen(file_text) AS size_bytes
FROM ingest_landing_files
JOIN landing_files USING (file_id)
QUALIFY in_bronze
