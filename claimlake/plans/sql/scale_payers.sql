-- Ten numbered copies of each payer.
SELECT * EXCLUDE (prefix) REPLACE (prefix || payer_id AS payer_id)
FROM (SELECT *, unnest(generate_series(1, 10)) || '_' AS prefix FROM silver_payers_dim)
