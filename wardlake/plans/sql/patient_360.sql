-- uses: patient_summary
SELECT * EXCLUDE (first_admit_time, last_admit_time, abnormal_observation_count) FROM patient_summary
