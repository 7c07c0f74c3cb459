-- Types of posting as delivered and in upper case.
SELECT type, count(*) AS row_count, upper(type) AS transaction_type FROM transaction_cells GROUP BY type
