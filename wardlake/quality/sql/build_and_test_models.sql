-- uses: silver_cells, patient_summary, provider_utilization
WITH cells AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'stg_' || entity AS model_name, column_name, value FROM silver_cells
        UNION ALL
        SELECT 'patient_summary', 'patient_id', patient_id FROM patient_summary
        UNION ALL
        SELECT 'provider_utilization', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM provider_utilization)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )
    GROUP BY ALL
),
tests (model_name, column_name, test_names) AS (
    VALUES
        ('stg_patients', 'patient_id', ['not_null', 'unique']),
        ('stg_encounters', 'encounter_id', ['not_null', 'unique']),
        ('stg_encounters', 'patient_id', ['not_null']),
        ('stg_observations', 'observation_id', ['not_null', 'unique']),
        ('stg_observations', 'patient_id', ['not_null']),
        ('patient_summary', 'patient_id', ['not_null', 'unique']),
        ('provider_utilization', 'provider_id', ['not_null', 'unique']),
        ('provider_utilization', 'total_encounters', ['not_null']),
        ('provider_utilization', 'total_patients_served', ['not_null'])
)
SELECT
    model_name,
    column_name,
    test_name,
    IF(starts_with(model_name, 'stg_'), 'view', 'table') AS materialized,
    coalesce(sum(copies), 0)::BIGINT AS model_rows,
    CASE test_name
        WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)
        ELSE count(value) FILTER (copies > 1)
    END::BIGINT AS failures,
    failures = 0 AS passed
FROM (SELECT model_name, column_name, unnest(test_names) AS test_name FROM tests)
LEFT JOIN cells USING (model_name, column_name)
GROUP BY model_name, column_name, test_name
