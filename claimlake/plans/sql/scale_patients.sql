-- Ten thousand numbered copies of each patient, named after the payer of their own copy.
SELECT
    p.prefix || patient_id AS patient_id, first_name, last_name, date_of_birth, gender, age,
    p.prefix || p.payer_id AS payer_id, y.payer_name, p.silver_processing_timestamp
FROM (SELECT *, unnest(generate_series(1, 10000)) || '_' AS prefix FROM silver_patients_dim) p
LEFT JOIN scale_payers y ON y.payer_id = p.prefix || p.payer_id
