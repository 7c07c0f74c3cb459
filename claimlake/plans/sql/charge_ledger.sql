-- The coded charges of the transaction fact.
SELECT * FROM silver_claims_transactions_fact WHERE transaction_type = 'CHARGE' AND procedure_code IS NOT NULL
