-- uses: parsed_patients
WITH deliveries AS (
    SELECT *, row(given_name, family_name, gender, birth_date, city, source_system) AS content
    FROM parsed_patients
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, landed_at ORDER BY given_name, family_name, gender, birth_date, city, source_system
    ) = 1
)
SELECT
    patient_id,
    (row_number() OVER versions)::INT AS version,
    given_name, family_name, gender, birth_date, city, source_system,
    landed_at AS valid_from,
    lead(landed_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM (FROM deliveries QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY patient_id ORDER BY landed_at))
WINDOW versions AS (PARTITION BY patient_id ORDER BY landed_at)
