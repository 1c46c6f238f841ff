-- uses: clean_patients, clean_encounters, readmissions_30_day
WITH stays AS (
    SELECT
        provider_id,
        encounter_type,
        hospital_unit,
        CASE WHEN birth_date <= admit_time::DATE
            THEN (strftime(admit_time, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 100000
        END AS decades,
        date_diff('microsecond', admit_time, discharge_time) / 3600e6 AS hours,
        (encounter_id IN (SELECT encounter_id FROM readmissions_30_day WHERE readmitted))::INT AS returned
    FROM clean_encounters
    LEFT JOIN clean_patients USING (patient_id)
    WHERE provider_id IS NOT NULL AND admit_time <= discharge_time
)
SELECT
    provider_id,
    count(*) AS stays,
    sum(hours) AS observed_hours,
    sum(usual_hours) AS expected_hours,
    observed_hours / nullif(expected_hours, 0) AS hours_ratio,
    sum(returned)::BIGINT AS observed_readmissions,
    sum(usual_returns) AS expected_readmissions,
    observed_readmissions / nullif(expected_readmissions, 0) AS readmission_ratio
FROM (
    SELECT *, avg(hours) OVER peers AS usual_hours, avg(returned) OVER peers AS usual_returns
    FROM stays
    WINDOW peers AS (PARTITION BY encounter_type, hospital_unit, decades)
)
GROUP BY provider_id
