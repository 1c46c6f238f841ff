SELECT
    job_name,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    coalesce(sum(records_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_processed,
    avg(duration) FILTER (status = 'SUCCESS' AND duration >= 0) AS avg_seconds,
    max(duration) FILTER (status = 'SUCCESS' AND duration >= 0) AS max_seconds,
    last(status ORDER BY started_at, run_id) AS last_status,
    string_split(last(error_message ORDER BY started_at, run_id) FILTER (status = 'FAILED'), chr(10))[1] AS last_error
FROM (SELECT *, date_diff('microsecond', started_at, completed_at) / 1e6 AS duration FROM job_runs)
GROUP BY job_name
