-- What becomes of each silver table on a first run.
SELECT
    table_name,
    CASE WHEN max(checked_rows) = 0 THEN 'skipped' WHEN max(violations) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
    max(checked_rows) AS built_rows,
    CASE WHEN max(violations) = 0 THEN max(checked_rows) ELSE 0 END AS stored_rows
FROM silver_contract_report
GROUP BY table_name
