-- Typed postings.
SELECT
    transaction_id, claim_id, transaction_date, transaction_amount, procedure_code, transaction_type,
    $as_of() AS silver_processing_timestamp
FROM cleaned_postings
