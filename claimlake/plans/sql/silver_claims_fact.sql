-- Claims with the totals of their postings.
SELECT
    claim_id, patient_id, provider_id, claim_start_date, claim_end_date,
    coalesce(total_billed_amount, 0) AS total_billed_amount,
    coalesce(total_paid_amount, 0) AS total_paid_amount,
    coalesce(patient_responsibility_amount, 0) AS patient_responsibility_amount,
    $as_of() AS silver_processing_timestamp
FROM cleaned_claims
LEFT JOIN claim_totals USING (claim_id)
