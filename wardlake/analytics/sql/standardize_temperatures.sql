-- Works in whole units of 10^-15 degrees, so that a half is recognised exactly.
-- uses: clean_observations
WITH scaled AS (
    SELECT
        *,
        replace(try_cast(observation_value::VARCHAR AS DECIMAL(30, 15))::VARCHAR, '.', '')::HUGEINT AS units,
        CASE upper(unit) WHEN 'C' THEN units * 9 WHEN 'F' THEN (units - 32000000000000000) * 5 END AS ninths,
        abs(ninths) // 900000000000000 AS tenths,
        abs(ninths) - tenths * 900000000000000 AS remainder
    FROM clean_observations
    WHERE observation_code = 'temperature'
)
SELECT
    observation_id,
    patient_id,
    observation_value,
    unit,
    sign(ninths) * (tenths + (remainder + (tenths & 1) > 450000000000000)::INT) / 10 AS celsius
FROM scaled
