-- uses: clean_patients, clean_encounters
SELECT
    patient_id,
    coalesce(sum(visits), 0)::BIGINT AS encounters,
    count(provider_id) AS providers_seen,
    first(provider_id ORDER BY visits DESC, last_seen DESC NULLS LAST, provider_id) AS provider_id,
    coalesce(max(visits), 0) AS provider_encounters,
    max(visits) / sum(visits) AS continuity
FROM clean_patients
LEFT JOIN (
    SELECT patient_id, provider_id, count(*) AS visits, max(admit_time) AS last_seen
    FROM clean_encounters
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
) USING (patient_id)
GROUP BY patient_id
