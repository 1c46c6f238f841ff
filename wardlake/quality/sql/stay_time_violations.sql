-- uses: clean_patients, clean_encounters
SELECT encounter_id, problem, patient_id, date_diff('microsecond', early, late) / 3.6e9 AS hours_off
FROM (
    SELECT encounter_id, 'reversed' AS problem, patient_id, discharge_time AS early, admit_time AS late
    FROM clean_encounters
    UNION ALL
    SELECT encounter_id, 'before_birth', patient_id, admit_time, birth_date::TIMESTAMP
    FROM clean_encounters JOIN clean_patients USING (patient_id)
    UNION ALL
    SELECT encounter_id, 'overlap', patient_id, admit_time, max(discharge_time) OVER (
        PARTITION BY patient_id ORDER BY admit_time, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    FROM clean_encounters
    WHERE admit_time < discharge_time
)
WHERE early < late
