-- uses: parsed_cells
WITH cells AS (SELECT entity, column_name AS field_name, value, count(*) AS copies FROM parsed_cells GROUP BY ALL),
applicable AS (
    SELECT * REPLACE (IF(rule_kind = 'row_count', 'patient_id', field_name) AS field_name)
    FROM quality_rules
    WHERE rule_kind IN ('row_count', 'not_null', 'unique')
        OR rule_kind = 'between' AND field_name = 'observation_value'
        OR rule_kind = 'in_set' AND NOT regexp_matches(field_name, '_(date|time|value|flag|at)$')
),
counted AS (
    SELECT
        rule_id,
        sum(IF(value IS NOT NULL OR rule_kind IN ('not_null', 'row_count'), copies, 0))::BIGINT AS checked,
        sum(IF(CASE
            WHEN value IS NULL THEN rule_kind = 'not_null'
            WHEN rule_kind = 'unique' THEN copies > 1
            WHEN rule_kind = 'between' THEN value::DOUBLE < min_value OR value::DOUBLE > max_value
            WHEN rule_kind = 'in_set' THEN list_contains(allowed_values, value) IS NOT TRUE
        END, copies, 0))::BIGINT AS unexpected
    FROM applicable
    JOIN cells USING (entity, field_name)
    GROUP BY rule_id
)
SELECT
    rule_id,
    suite_name,
    checked,
    unexpected,
    CASE
        WHEN checked IS NULL THEN false
        WHEN rule_kind = 'row_count' THEN (checked < min_value OR checked > max_value) IS NOT TRUE
        ELSE checked = 0 OR (checked - unexpected) / checked >= coalesce(mostly, 1)
    END AS success,
    bool_and(success) OVER (PARTITION BY suite_name) AS suite_success
FROM quality_rules
LEFT JOIN counted USING (rule_id)
