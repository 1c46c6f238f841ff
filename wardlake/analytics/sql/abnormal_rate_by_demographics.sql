-- uses: clean_patients, clean_observations
SELECT
    observation_code,
    gender,
    CASE WHEN birth_date <= effective_time::DATE
        THEN (strftime(effective_time, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 100000 * 10
    END AS age_decade,
    count(*) AS observations,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (abnormal_flag) AS abnormal_observations,
    abnormal_observations / nullif(count(abnormal_flag), 0) AS abnormal_rate
FROM clean_observations
JOIN clean_patients USING (patient_id)
GROUP BY observation_code, gender, age_decade
