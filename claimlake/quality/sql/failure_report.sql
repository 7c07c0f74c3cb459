-- Each row of the next patient dimension with each rule it breaks.
WITH built AS (SELECT *, count(*) OVER (PARTITION BY patient_id) AS copies FROM patient_dimension_runs WHERE run_no = 2)
SELECT 'patient_id' AS column_name, 'unique' AS rule, patient_id AS row_key, patient_id AS failure_case
FROM built WHERE copies > 1
UNION ALL SELECT 'date_of_birth', 'not_null', patient_id, NULL FROM built WHERE date_of_birth IS NULL
UNION ALL SELECT 'age', 'not_null', patient_id, NULL FROM built WHERE age IS NULL
UNION ALL SELECT 'age', 'range', patient_id, CAST(age AS VARCHAR) FROM built WHERE age NOT BETWEEN 0 AND 120
UNION ALL
SELECT 'gender', 'allowed', patient_id, gender FROM built WHERE gender NOT IN ('Male', 'Female', 'Other', 'Unknown')
