-- uses: clean_patients
SELECT
    'Patient' AS resource_type,
    patient_id AS id,
    [{'given': [given_name], 'family': family_name}] AS name,
    gender,
    strftime(birth_date, '%Y-%m-%d') AS birth_date,
    [{'city': city}] AS address
FROM clean_patients
