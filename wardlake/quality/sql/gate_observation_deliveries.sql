-- uses: parsed_observations
SELECT
    source_file,
    count(*) AS delivered_rows,
    count(*) FILTER (kept) AS clean_rows,
    count(observation_value) FILTER (kept) AS values_checked,
    count(*) FILTER (kept AND observation_value NOT BETWEEN 0 AND 300) AS out_of_range,
    clean_rows >= 1 AND out_of_range * 100 <= values_checked AS accepted
FROM (
    SELECT *, observation_id IS NOT NULL AND patient_id IS NOT NULL AND row_number() OVER (
        PARTITION BY source_file, observation_id
        ORDER BY patient_id, encounter_id, observation_code, observation_value, unit, effective_time, abnormal_flag
    ) = 1 AS kept
    FROM parsed_observations
)
GROUP BY source_file
