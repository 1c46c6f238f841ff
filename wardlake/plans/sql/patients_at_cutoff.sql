-- The silver patients as they stood before the default cutoff of the refresh jobs.
-- uses: parsed_patients
SELECT DISTINCT patient_id FROM parsed_patients WHERE landed_at < '2026-06-24' AND patient_id IS NOT NULL
