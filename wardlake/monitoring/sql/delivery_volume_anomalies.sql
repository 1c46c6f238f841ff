WITH days AS (
    SELECT
        source_name,
        split_part(split_part(file_name, '_', 1), '.', 1) AS entity,
        landed_at::DATE AS delivery_day,
        sum(row_count)::BIGINT AS delivered_rows
    FROM (
        SELECT * FROM ingestion_log
        WHERE status = 'INGESTED' AND file_name LIKE '%.csv' AND row_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_name, file_name ORDER BY landed_at, id) = 1
    )
    GROUP BY ALL
),
compared AS (
    SELECT *, IF(count(*) OVER recent = 7, quantile_disc(delivered_rows, 0.5) OVER recent, NULL) AS baseline_rows
    FROM days
    WINDOW recent AS (PARTITION BY source_name, entity ORDER BY delivery_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN baseline_rows IS NULL THEN 'no_baseline'
    WHEN delivered_rows > 3 * baseline_rows THEN 'spike'
    WHEN 3 * delivered_rows < baseline_rows THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM compared
