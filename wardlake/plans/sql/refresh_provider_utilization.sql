-- uses: provider_utilization, encounters_at_cutoff
SELECT *
FROM provider_utilization
LEFT JOIN (
    SELECT provider_id, count(*) AS previous_encounters, count(DISTINCT patient_id) AS previous_patients_served
    FROM encounters_at_cutoff
    GROUP BY provider_id
) USING (provider_id)
