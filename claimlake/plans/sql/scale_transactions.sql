-- A hundred numbered copies of each posting.
SELECT * EXCLUDE (prefix) REPLACE (prefix || transaction_id AS transaction_id, prefix || claim_id AS claim_id)
FROM (SELECT *, unnest(generate_series(1, 100)) || '_' AS prefix FROM silver_claims_transactions_fact)
