-- uses: clean_patients
WITH RECURSIVE people AS MATERIALIZED (
    SELECT patient_id, birth_date, nullif(lower(COLUMNS(['given_name', 'family_name', 'city'])), '') AS '\0'
    FROM clean_patients
),
links AS MATERIALIZED (
    SELECT a.patient_id AS member_id, b.patient_id AS other_id
    FROM people AS a
    JOIN people AS b USING (birth_date)
    WHERE IF(a.given_name = b.given_name, 1, 0) + IF(a.family_name = b.family_name, 1, 0)
        + IF(a.city = b.city, 1, 0) >= 2
),
reachable AS (
    SELECT patient_id, patient_id AS member_id FROM people
    UNION
    SELECT patient_id, other_id FROM reachable JOIN links USING (member_id)
)
SELECT
    reachable.patient_id,
    min(member_id) AS master_id,
    count(*) AS group_size,
    count(DISTINCT source_system) AS source_systems
FROM reachable
JOIN clean_patients AS member ON member.patient_id = member_id
GROUP BY reachable.patient_id
