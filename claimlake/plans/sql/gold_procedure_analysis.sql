-- Charges by procedure.
SELECT
    procedure_code, count(DISTINCT transaction_id) AS transaction_count, $total(transaction_amount) AS total_amount,
    total_amount / transaction_count AS avg_amount, $as_of() AS gold_processing_timestamp
FROM coded_charges
GROUP BY procedure_code
