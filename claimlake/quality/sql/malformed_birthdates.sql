-- Birthdates that are not a plain date.
SELECT 'date_of_birth' AS column_name, 'pattern' AS rule, id AS row_key, birthdate AS failure_case
FROM next_patient_cells
WHERE NOT regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}')
