-- Claims totalled under their patient's latest payer.
SELECT
    coalesce(p.payer_id, 'UNASSIGNED') AS payer_id, coalesce(p.payer_name, 'Self-Pay / Unspecified') AS payer_name,
    count(DISTINCT claim_id) AS total_claims_count,
    $total(c.total_billed_amount) AS total_billed_amount, $total(c.total_paid_amount) AS total_paid_amount,
    $total(c.total_paid_amount) / total_claims_count AS avg_paid_per_claim,
    $total(c.patient_responsibility_amount) / total_claims_count AS avg_patient_responsibility,
    $as_of() AS gold_processing_timestamp
FROM silver_claims_fact c
LEFT JOIN silver_patients_dim p USING (patient_id)
GROUP BY 1, 2
