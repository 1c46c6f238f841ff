-- uses: delivered_records
SELECT
    file_path AS file_name,
    record_number,
    nullif(fields[list_position(header, 'observation_id')], '') AS observation_id,
    nullif(fields[list_position(header, 'patient_id')], '') AS patient_id,
    nullif(fields[list_position(header, 'encounter_id')], '') AS encounter_id,
    nullif(fields[list_position(header, 'observation_code')], '') AS observation_code,
    nullif(fields[list_position(header, 'observation_value')], '') AS observation_value,
    nullif(fields[list_position(header, 'unit')], '') AS unit,
    nullif(fields[list_position(header, 'effective_time')], '') AS effective_time,
    nullif(fields[list_position(header, 'abnormal_flag')], '') AS abnormal_flag,
    len(fields) = len(header) AS well_formed
FROM delivered_records
WHERE file_path LIKE 'observations%'
