-- The run log of the restart drill. The wording of the error is the drill's own.
-- uses: clean_patients, clean_encounters, clean_observations
WITH cleanings (job_name, records_processed) AS (
    SELECT 'clean_patients', count(*) FROM clean_patients
    UNION ALL
    SELECT 'clean_encounters', count(*) FROM clean_encounters
    UNION ALL
    SELECT 'clean_observations', count(*) FROM clean_observations
)
SELECT 1 AS attempt, job_name, 'SUCCESS' AS status, records_processed, NULL AS error_message FROM cleanings
UNION ALL
SELECT 1, 'load_silver_to_warehouse', 'FAILED', 0, 'StagedOutage: the warehouse went away during a restart drill'
UNION ALL
SELECT 2, 'load_silver_to_warehouse', 'SUCCESS', sum(records_processed)::BIGINT, NULL FROM cleanings
UNION ALL
SELECT 2, 'patient_360', 'SUCCESS', count(*), NULL FROM clean_patients
