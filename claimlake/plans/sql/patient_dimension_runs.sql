-- The patient dimension as built from each of the two extracts.
SELECT
    p.* EXCLUDE (city), e.payer_id, coalesce(y.payer_name, 'Self-Pay / Unspecified') AS payer_name,
    $as_of() AS silver_processing_timestamp
FROM cleaned_patients p
LEFT JOIN (SELECT * FROM latest_encounters WHERE EXISTS (SELECT 1 FROM payers)) e ON e.patient_id = p.patient_id
LEFT JOIN silver_payers_dim y ON y.payer_id = e.payer_id
