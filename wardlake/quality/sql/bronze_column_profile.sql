-- uses: entity_columns, raw_cells
SELECT
    entity,
    column_name,
    sum(copies)::BIGINT AS row_count,
    sum(IF(value IS NULL, copies, 0))::BIGINT AS null_count,
    sum(IF(trim(value, ' ') = '', copies, 0))::BIGINT AS blank_count,
    sum(IF(trim(value, ' ') NOT IN ('', value), copies, 0))::BIGINT AS padded_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(IF(value IS NULL, 0, copies)) AS top_count
FROM (
    SELECT entity, column_name, value, count(source_file) AS copies
    FROM entity_columns
    LEFT JOIN raw_cells USING (entity, column_name)
    GROUP BY ALL
)
GROUP BY ALL
