-- The ids whose sets of values differ between the two patient extracts.
WITH earlier AS (SELECT * FROM patient_cells UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (id))))),
later AS (SELECT * FROM next_patient_cells UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (id))))),
differing AS (
    SELECT id, string_agg(DISTINCT field, ',' ORDER BY field) AS fields
    FROM ((SELECT * FROM earlier EXCEPT SELECT * FROM later) UNION (SELECT * FROM later EXCEPT SELECT * FROM earlier))
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT patient_id, change, CASE WHEN change = 'changed' THEN fields END AS changed_columns
FROM (
    SELECT
        id AS patient_id, fields,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM earlier WHERE earlier.id = differing.id) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM later WHERE later.id = differing.id) THEN 'removed'
            ELSE 'changed'
        END AS change
    FROM differing
)
