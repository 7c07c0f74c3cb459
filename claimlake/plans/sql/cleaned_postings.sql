-- Dated postings on a named claim.
SELECT
    chargeid AS transaction_id, claimid AS claim_id, patientid AS patient_id, providerid AS provider_id,
    $time(fromdate) AS transaction_date, upper(type) AS transaction_type,
    $amount(amount) AS transaction_amount, $amount(payments) AS payments, procedurecode AS procedure_code
FROM transaction_cells
WHERE chargeid IS NOT NULL AND claimid IS NOT NULL AND transaction_date IS NOT NULL
