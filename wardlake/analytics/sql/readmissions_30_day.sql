-- uses: clean_encounters
SELECT
    stay.encounter_id,
    stay.patient_id,
    stay.discharge_time,
    later.encounter_id IS NOT NULL AS readmitted,
    later.encounter_id AS readmission_id,
    date_diff('microsecond', stay.discharge_time, later.admit_time) / 3.6e9 AS hours_to_readmission
FROM clean_encounters AS stay
LEFT JOIN clean_encounters AS later
    ON later.patient_id = stay.patient_id AND later.encounter_type = 'inpatient'
    AND later.admit_time > stay.discharge_time AND later.admit_time <= stay.discharge_time + INTERVAL 720 HOURS
WHERE stay.encounter_type = 'inpatient' AND stay.admit_time <= stay.discharge_time
QUALIFY row_number() OVER (PARTITION BY stay.encounter_id ORDER BY later.admit_time, later.encounter_id) = 1
