-- Two runs that publish the patient dimension to one table.
WITH runs AS (
    SELECT
        run_no, count(patient_id) AS built_rows,
        CASE
            WHEN count(patient_id) = 0 THEN 'skipped'
            WHEN count(patient_id) > count(DISTINCT patient_id) THEN 'rejected'
            WHEN bool_or(age IS NULL OR age NOT BETWEEN 0 AND 120) THEN 'rejected'
            WHEN bool_or(gender NOT IN ('Male', 'Female', 'Other', 'Unknown')) THEN 'rejected'
            ELSE 'loaded'
        END AS status
    FROM (VALUES (1), (2)) AS numbers (run_no)
    LEFT JOIN patient_dimension_runs USING (run_no)
    GROUP BY run_no
)
SELECT
    r.run_no, r.status, r.built_rows, coalesce(arg_max(good.built_rows, good.run_no), 0) AS stored_rows,
    max(good.run_no) AS stored_run
FROM runs r
LEFT JOIN runs good ON good.run_no <= r.run_no AND good.status = 'loaded'
GROUP BY r.run_no, r.status, r.built_rows
