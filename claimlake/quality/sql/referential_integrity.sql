-- Missing and dangling links between the sources.
WITH links (child_table, child_column, parent_table) AS (
    VALUES
        ('encounters', 'patient', 'patients'),
        ('encounters', 'payer', 'payers'),
        ('claims', 'patientid', 'patients'),
        ('claims_transactions', 'patientid', 'patients'),
        ('claims_transactions', 'claimid', 'claims')
),
ids AS (SELECT DISTINCT table_name, cell FROM source_cells WHERE column_name = 'id')
SELECT
    child_table, child_column, count(*) - 1 AS child_rows, count(*) - 1 - count(c.cell) AS missing_rows,
    count(c.cell) FILTER (p.cell IS NULL) AS orphan_rows, count(DISTINCT c.cell) FILTER (p.cell IS NULL) AS orphan_keys
FROM links
JOIN source_cells c ON c.table_name = child_table AND c.column_name = child_column
LEFT JOIN ids p ON p.table_name = parent_table AND p.cell = c.cell
GROUP BY child_table, child_column
