WITH sequenced AS (
    SELECT
        *,
        lead(started_at) OVER (PARTITION BY job_name ORDER BY started_at, run_id) AS next_start,
        row_number() OVER (PARTITION BY job_name ORDER BY started_at, run_id)
            - row_number() OVER (PARTITION BY job_name, status ORDER BY started_at, run_id) AS streak
    FROM job_runs
    WHERE status IN ('SUCCESS', 'FAILED')
)
SELECT
    first(run_id ORDER BY started_at, run_id) AS first_run_id,
    job_name,
    min(started_at) AS failed_since,
    count(*) AS failed_runs,
    last(next_start ORDER BY started_at, run_id) AS recovered_at,
    date_diff('microsecond', failed_since, recovered_at) / 3.6e9 AS outage_hours
FROM sequenced
WHERE status = 'FAILED'
GROUP BY job_name, streak
