-- Postings totalled by provider and type.
SELECT provider_id, transaction_type, $total(transaction_amount) AS total_amount, $total(payments) AS total_payments
FROM cleaned_postings
WHERE provider_id IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY provider_id, transaction_type
