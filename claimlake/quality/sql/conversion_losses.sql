-- The cells of each time and money column that cannot be read.
WITH typed AS (
    SELECT *, 'timestamp' AS target_type, $time(cell) IS NOT NULL AS readable
    FROM source_cells
    WHERE column_name IN ('birthdate', 'start', 'stop', 'servicedate', 'lastbilleddatep', 'fromdate')
    UNION ALL
    SELECT *, 'double', $is_number(cell)
    FROM source_cells
    WHERE column_name IN ('total_claim_cost', 'payer_coverage', 'amount', 'payments') OR column_name LIKE 'outstanding%'
)
SELECT
    table_name, column_name, target_type, count(*) - 1 - count(cell) AS missing_count,
    count(cell) FILTER (readable) AS converted_count, count(cell) FILTER (NOT readable) AS failed_count,
    min(cell) FILTER (NOT readable) AS least_failed_value
FROM typed
GROUP BY table_name, column_name, target_type
