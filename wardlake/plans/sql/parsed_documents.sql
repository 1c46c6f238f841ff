-- What every received JSON document says, sound or not.
SELECT
    document_id,
    file_name,
    landed_at,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    doc ->> '$.resourceType' AS resource_type,
    CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN trim(doc ->> '$.id', ' ') END AS patient_id,
    trim(doc ->> '$.name[0].given[0]', ' ') AS given_name,
    trim(doc ->> '$.name[0].family', ' ') AS family_name,
    trim(doc ->> '$.gender', ' ') AS gender,
    try_cast(regexp_extract(doc ->> '$.birthDate', '^ *(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS birth_date,
    trim(doc ->> '$.address[0].city', ' ') AS city
FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_text END AS doc FROM patient_documents)
