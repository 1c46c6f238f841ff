-- uses: parsed_documents
SELECT document_id, problem, file_name
FROM (
    SELECT document_id, file_name, unnest(CASE
        WHEN NOT is_object THEN ['not_json']
        WHEN resource_type IS DISTINCT FROM 'Patient' THEN ['not_patient']
        ELSE [
            IF(patient_id <> '', NULL, 'no_id'),
            IF(given_name <> '' AND family_name <> '', NULL, 'no_name'),
            IF(gender IN ('male', 'female'), NULL, 'bad_gender'),
            IF(birth_date IS NOT NULL, NULL, 'bad_birth_date'),
            IF(city <> '', NULL, 'no_city')
        ]
    END) AS problem
    FROM parsed_documents
)
WHERE problem IS NOT NULL
