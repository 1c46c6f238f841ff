WITH logged AS (
    SELECT * FROM ingestion_log
    WHERE status = 'INGESTED' AND file_name LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, id DESC) = 1
),
held AS (
    SELECT source_file AS file_name, count(*) AS held_rows
    FROM (
        SELECT source_file FROM raw_patients
        UNION ALL
        SELECT source_file FROM raw_encounters
        UNION ALL
        SELECT source_file FROM raw_observations
    )
    GROUP BY source_file
)
SELECT
    file_name,
    row_count::BIGINT AS logged_rows,
    coalesce(held_rows, 0) AS bronze_rows,
    CASE
        WHEN id IS NULL THEN 'not_logged'
        WHEN logged_rows IS NULL THEN 'no_count'
        WHEN logged_rows = bronze_rows THEN 'match'
        ELSE 'mismatch'
    END AS outcome
FROM logged
FULL JOIN held USING (file_name)
