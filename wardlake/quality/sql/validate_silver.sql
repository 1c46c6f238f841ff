-- uses: silver_cells
WITH cells AS (
    SELECT 'silver_' || entity AS table_name, column_name, value, count(*) AS copies FROM silver_cells GROUP BY ALL
),
column_checks (table_name, column_name, expectation) AS (
    VALUES
        ('silver_patients', 'patient_id', 'not_null'),
        ('silver_patients', 'patient_id', 'unique'),
        ('silver_encounters', 'encounter_id', 'not_null'),
        ('silver_encounters', 'encounter_id', 'unique'),
        ('silver_encounters', 'patient_id', 'not_null'),
        ('silver_encounters', 'provider_id', 'not_null'),
        ('silver_observations', 'observation_id', 'not_null'),
        ('silver_observations', 'observation_id', 'unique'),
        ('silver_observations', 'patient_id', 'not_null')
),
results AS (
    SELECT
        table_name,
        column_name,
        expectation,
        coalesce(sum(copies), 0)::BIGINT AS total,
        coalesce(
            sum(copies) FILTER (IF(value IS NULL, expectation = 'not_null', expectation = 'unique' AND copies > 1)), 0
        )::BIGINT AS unexpected,
        unexpected = 0 AS success
    FROM column_checks
    LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, expectation
    UNION ALL
    SELECT 'silver_patients', '*', 'row_count', count(*), 0, count(*) BETWEEN 1 AND 10000000 FROM clean_patients
    UNION ALL
    SELECT
        'silver_encounters', 'admit_time', 'time_order', count(*),
        count(*) FILTER (admit_time > discharge_time) AS reversed, reversed = 0
    FROM clean_encounters
    UNION ALL
    SELECT
        'silver_observations', 'observation_value', 'between', count(observation_value) AS judged,
        count(*) FILTER (observation_value NOT BETWEEN 0 AND 300) AS outside, outside * 100 <= judged
    FROM clean_observations
)
SELECT *, bool_and(success) OVER () AS gate_passed FROM results
