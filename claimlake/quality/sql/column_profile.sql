-- Missing values, distinct values and lengths per source column.
SELECT
    table_name, column_name, count(*) - 1 AS row_count, count(*) - 1 - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, min(length(cell)) AS min_length, max(length(cell)) AS max_length
FROM source_cells
GROUP BY table_name, column_name
