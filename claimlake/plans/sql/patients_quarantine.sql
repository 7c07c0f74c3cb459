-- The distinct rows of the next patient dimension, with the first fault of each.
SELECT
    *,
    CASE
        WHEN date_of_birth IS NULL THEN 'birthdate'
        WHEN age NOT BETWEEN 0 AND 120 THEN 'age'
        WHEN gender NOT IN ('Male', 'Female', 'Other', 'Unknown') THEN 'gender'
        WHEN count(*) OVER (PARTITION BY patient_id) > 1 THEN 'conflict'
    END AS reason
FROM (SELECT DISTINCT * EXCLUDE (run_no) FROM patient_dimension_runs WHERE run_no = 2)
