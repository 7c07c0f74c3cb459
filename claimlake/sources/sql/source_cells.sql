-- Every cell of the five sources as a row. Each column also has one row of weight 0, so that
-- the columns of an empty table appear.
SELECT 'patients' AS table_name, *
FROM (SELECT 1 AS weight, * FROM patient_cells UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'payers', *
FROM (SELECT 1 AS weight, * FROM payer_cells UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'encounters', *
FROM (SELECT 1 AS weight, * FROM encounter_cells UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'claims', *
FROM (SELECT 1 AS weight, * FROM claim_cells UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'claims_transactions', *
FROM (SELECT 1 AS weight, * FROM transaction_cells UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
