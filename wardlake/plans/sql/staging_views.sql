-- uses: entity_columns, silver_cells
SELECT
    'stg_' || entity AS view_name, column_name, position, count(cells.entity) AS row_count, count(value) AS filled_count
FROM entity_columns
LEFT JOIN silver_cells AS cells USING (entity, column_name)
GROUP BY ALL
