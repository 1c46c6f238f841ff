-- uses: parsed_documents
SELECT document_id, patient_id, given_name, family_name, gender, birth_date, city
FROM parsed_documents
WHERE is_object AND resource_type = 'Patient' AND patient_id IS NOT NULL
