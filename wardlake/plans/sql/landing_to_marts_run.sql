-- uses: patients_after_landing as raw_patients, encounters_after_landing as raw_encounters
-- uses: observations_after_landing as raw_observations, patient_summary, validate_silver
SELECT *, (SELECT bool_and(success) FROM validate_silver) AS gate_passed FROM patient_summary
