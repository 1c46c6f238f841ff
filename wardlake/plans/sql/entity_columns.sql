-- One row per delivered column of each entity, with its place in the layout.
WITH layouts (entity, names) AS (
    VALUES
        ('patients', ['patient_id', 'given_name', 'family_name', 'gender', 'birth_date', 'city', 'source_system']),
        ('encounters', [
            'encounter_id', 'patient_id', 'provider_id', 'encounter_type', 'admit_time', 'discharge_time',
            'hospital_unit'
        ]),
        ('observations', [
            'observation_id', 'patient_id', 'encounter_id', 'observation_code', 'observation_value', 'unit',
            'effective_time', 'abnormal_flag'
        ])
)
SELECT entity, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position FROM layouts
