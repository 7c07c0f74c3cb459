-- What becomes of each mart on a first run, when silver holds all rows, valid or not.
WITH marts AS (
    SELECT
        r.table_name, CASE WHEN min(s.built_rows) = 0 THEN 0 ELSE max(r.checked_rows) END AS built_rows,
        max(r.violations) > 0 AS broken
    FROM gold_contract_report r
    JOIN mart_inputs i ON i.mart = r.table_name
    JOIN silver_load s ON s.table_name = i.silver_table
    GROUP BY r.table_name
)
SELECT
    table_name, CASE WHEN built_rows = 0 THEN 'skipped' WHEN broken THEN 'rejected' ELSE 'loaded' END AS status,
    built_rows, CASE WHEN broken THEN 0 ELSE built_rows END AS stored_rows
FROM marts
