-- uses: patient_360
SELECT * FROM patient_360
