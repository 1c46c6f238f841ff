SELECT trim(patient_id, ' ') AS patient_id, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_observations
WHERE raw_observations.patient_id <> ''
GROUP BY 1
QUALIFY rows_estimate * 1000 >= total_rows
