-- The audit of a first refresh, in which gold sees only the silver tables that were published.
SELECT
    'bronze' AS layer, 'bronze_' || table_name AS table_name,
    CASE WHEN row_count = 0 THEN 'skipped' ELSE 'loaded' END AS status, row_count
FROM extract_row_counts
UNION ALL
SELECT 'silver', table_name, status, stored_rows FROM silver_load
UNION ALL
SELECT
    'gold', g.table_name, CASE WHEN min(s.stored_rows) = 0 THEN 'skipped' ELSE g.status END,
    CASE WHEN min(s.stored_rows) = 0 THEN 0 ELSE g.stored_rows END
FROM gold_load g
JOIN mart_inputs i ON i.mart = g.table_name
JOIN silver_load s ON s.table_name = i.silver_table
GROUP BY g.table_name, g.status, g.stored_rows
