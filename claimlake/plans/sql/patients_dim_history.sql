-- Each state of a valid patient in two extracts a week apart, and when it held.
WITH checked AS (
    SELECT
        *,
        date_of_birth IS NOT NULL AND age BETWEEN 0 AND 120 AND gender IN ('Male', 'Female', 'Other', 'Unknown')
            AND count(*) OVER (PARTITION BY run_no, patient_id) = 1 AS is_valid
    FROM (SELECT DISTINCT * FROM patient_dimension_runs)
),
states AS (
    SELECT
        patient_id, first_name, last_name, date_of_birth, gender, payer_id, payer_name,
        min(run_no) AS first_run, max(run_no) AS last_run
    FROM checked
    WHERE is_valid
    GROUP BY ALL
)
SELECT
    * EXCLUDE (first_run, last_run),
    if(first_run = 1, $as_of(), $as_of() + INTERVAL 7 DAY) AS valid_from,
    CASE
        WHEN last_run = 1 AND EXISTS (SELECT 1 FROM checked WHERE run_no = 2 AND is_valid)
            AND patient_id NOT IN (SELECT patient_id FROM checked WHERE run_no = 2 AND NOT is_valid)
        THEN $as_of() + INTERVAL 7 DAY
    END AS valid_to
FROM states
