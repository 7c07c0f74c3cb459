-- Charges for a known procedure.
SELECT * FROM cleaned_postings WHERE transaction_type = 'CHARGE' AND procedure_code IS NOT NULL
