-- Each provider's charges against the median price of the same procedures.
SELECT
    provider_id, count(*) AS charge_count, $total(transaction_amount) AS charged_amount,
    $total(usual) AS expected_amount, coalesce(charged_amount / nullif(expected_amount, 0), 0) AS price_index
FROM (
    SELECT *, quantile_disc(transaction_amount, 0.5) OVER (PARTITION BY procedure_code) AS usual
    FROM coded_charges
    WHERE transaction_amount > 0
)
WHERE provider_id IS NOT NULL
GROUP BY provider_id
