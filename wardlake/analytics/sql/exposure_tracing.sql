-- Lists every contact and follows every chain.
-- uses: clean_encounters, clean_observations
WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT
        one.patient_id,
        other.patient_id AS other_id,
        greatest(one.admit_time, other.admit_time) AS starts,
        least(one.discharge_time, other.discharge_time) AS ends
    FROM clean_encounters AS one
    JOIN clean_encounters AS other USING (provider_id, hospital_unit)
    WHERE one.patient_id <> other.patient_id AND starts < ends
        AND one.admit_time < other.discharge_time AND other.admit_time < one.discharge_time
),
chains AS (
    SELECT patient_id, 0 AS hops, min(effective_time) AS exposed_at
    FROM clean_observations
    WHERE observation_code = 'temperature' AND unit = 'C' AND observation_value BETWEEN 38.5 AND 45
        AND effective_time IS NOT NULL
    GROUP BY patient_id
    UNION
    SELECT other_id, hops + 1, greatest(exposed_at, starts)
    FROM chains
    JOIN contacts USING (patient_id)
    WHERE hops < 3 AND exposed_at < ends
)
SELECT patient_id, min(hops) AS hops, min(exposed_at) AS exposed_at FROM chains GROUP BY patient_id
