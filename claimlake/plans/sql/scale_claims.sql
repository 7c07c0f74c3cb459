-- A hundred numbered copies of each claim.
SELECT * EXCLUDE (prefix) REPLACE (prefix || claim_id AS claim_id, prefix || patient_id AS patient_id)
FROM (SELECT *, unnest(generate_series(1, 100)) || '_' AS prefix FROM silver_claims_fact)
