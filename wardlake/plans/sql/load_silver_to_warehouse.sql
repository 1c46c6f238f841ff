-- uses: silver_cells
WITH sizes (entity, row_count, patient_count, earliest, latest) AS (
    SELECT 'patients', count(*), count(DISTINCT patient_id), min(birth_date)::TIMESTAMP, max(birth_date)::TIMESTAMP
    FROM clean_patients
    UNION ALL
    SELECT 'encounters', count(*), count(DISTINCT patient_id), min(admit_time), max(admit_time) FROM clean_encounters
    UNION ALL
    SELECT 'observations', count(*), count(DISTINCT patient_id), min(effective_time), max(effective_time)
    FROM clean_observations
)
SELECT
    'silver_' || entity AS table_name,
    row_count,
    patient_count,
    count(column_name) - count(value) AS null_cells,
    coalesce(sum(length(value)) FILTER (NOT regexp_matches(column_name, '_(date|time|value|flag)$')), 0)::BIGINT
        AS text_length,
    earliest,
    latest
FROM sizes
LEFT JOIN silver_cells USING (entity)
GROUP BY ALL
