-- uses: master_patient_index, patient_summary
SELECT
    master_id,
    any_value(group_size) AS registrations,
    count(*) FILTER (total_encounters > 0) AS registrations_in_use,
    sum(total_encounters)::BIGINT AS total_encounters,
    sum(total_observations)::BIGINT AS total_observations,
    sum(abnormal_observation_count)::BIGINT AS abnormal_observation_count,
    min(first_admit_time) AS first_admit_time,
    max(last_admit_time) AS last_admit_time
FROM master_patient_index
JOIN patient_summary USING (patient_id)
GROUP BY master_id
