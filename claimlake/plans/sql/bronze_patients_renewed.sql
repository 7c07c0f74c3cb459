-- The next patient extract as bronze stores it, or the current one if the next is empty.
SELECT
    id AS patient_id, birthdate AS date_of_birth, "first" AS first_name, "last" AS last_name, gender, card_no, address,
    city, zip, income, $as_of() AS snapshot_date, $as_of() AS execution_timestamp, source_file,
    'bronze_layer_script' AS loaded_by
FROM (
    SELECT *, 'patients_next.csv' AS source_file FROM next_patient_cells
    UNION ALL
    SELECT *, 'patients.csv' FROM patient_cells WHERE NOT EXISTS (SELECT 1 FROM patients_next)
)
