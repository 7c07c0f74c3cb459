-- The complete rows of both patient extracts, which run_no tells apart.
SELECT
    run_no, id AS patient_id, $title("first") AS first_name, $title("last") AS last_name,
    $time(birthdate) AS date_of_birth,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'O' THEN 'Other' ELSE coalesce(gender, 'Unknown') END
        AS gender,
    CAST(trunc(floor((epoch_us($as_of()) - epoch_us(date_of_birth)) / 86400e6) / 365.25) AS BIGINT) AS age,
    city
FROM (SELECT 1 AS run_no, * FROM patient_cells UNION ALL SELECT 2, * FROM next_patient_cells)
WHERE id IS NOT NULL AND birthdate IS NOT NULL AND "first" IS NOT NULL AND "last" IS NOT NULL
