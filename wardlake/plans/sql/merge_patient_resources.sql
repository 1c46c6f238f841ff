-- uses: clean_patients, flatten_patient_resources
WITH latest AS (
    SELECT * FROM flatten_patient_resources JOIN patient_documents USING (document_id)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC, document_id DESC) = 1
),
merged AS (
    SELECT
        patient_id,
        coalesce(latest.given_name, known.given_name) AS given_name,
        coalesce(latest.family_name, known.family_name) AS family_name,
        coalesce(latest.gender, known.gender) AS gender,
        coalesce(latest.birth_date, known.birth_date) AS birth_date,
        coalesce(latest.city, known.city) AS city,
        source_system
    FROM clean_patients AS known
    FULL JOIN latest USING (patient_id)
)
SELECT *, IF(patient_id IN (SELECT patient_id FROM clean_patients), 'updated', 'inserted') AS change
FROM (FROM merged EXCEPT FROM clean_patients)
UNION ALL
SELECT *, 'unchanged' FROM (FROM merged INTERSECT FROM clean_patients)
