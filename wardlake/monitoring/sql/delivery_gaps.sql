WITH deliveries AS (
    SELECT source_name, split_part(split_part(file_name, '_', 1), '.', 1) AS entity, min(landed_at)::DATE AS day
    FROM ingestion_log
    WHERE status = 'INGESTED' AND file_name LIKE '%.csv'
    GROUP BY source_name, file_name
),
last_day AS (SELECT max(landed_at)::DATE FROM ingestion_log),
due AS (
    SELECT source_name, entity, unnest(generate_series(min(day), (FROM last_day), INTERVAL 1 DAY))::DATE AS day
    FROM deliveries
    GROUP BY source_name, entity
),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY source_name, entity ORDER BY day))::INT AS gap
    FROM (FROM due EXCEPT FROM deliveries)
)
SELECT
    source_name,
    entity,
    min(day) AS first_missing_day,
    max(day) AS last_missing_day,
    count(*)::INT AS missing_days,
    max(day) = (FROM last_day) AS ongoing
FROM missed
GROUP BY source_name, entity, gap
