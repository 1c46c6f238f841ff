-- uses: parsed_versions, parsed_cells, staging_views
WITH disputed AS (
    SELECT entity, record_id, column_name
    FROM (SELECT DISTINCT * FROM parsed_cells)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT *
FROM (
    SELECT entity, record_id, count(*) AS row_count, max(version) AS version_count FROM parsed_versions GROUP BY ALL
)
JOIN (
    SELECT entity, record_id, string_agg(column_name, ',' ORDER BY position) AS differing_columns
    FROM disputed
    JOIN staging_views USING (column_name)
    WHERE view_name = 'stg_' || entity
    GROUP BY ALL
) USING (entity, record_id)
