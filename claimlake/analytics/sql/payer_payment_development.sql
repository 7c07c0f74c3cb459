-- Payments by payer and month of service, developed to the longest delay by the chain-ladder method.
WITH origins AS (
    SELECT claim_id, date_trunc('month', claim_start_date) AS served, coalesce(e.payer_id, 'UNASSIGNED') AS payer
    FROM cleaned_claims
    LEFT JOIN latest_encounters e USING (patient_id)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY served, payer) = 1
),
received AS (
    SELECT
        payer AS payer_id, served, date_diff('month', served, $as_of()) - 1 AS age,
        date_diff('month', served, date_trunc('month', transaction_date)) AS delay, payments
    FROM cleaned_postings
    JOIN origins USING (claim_id)
    WHERE payments > 0 AND transaction_date < $as_of() AND served < $as_of()
),
steps AS (
    SELECT payer_id, step, coalesce($total(payments) / nullif($total(earlier), 0), 1) AS growth
    FROM (
        SELECT payer_id, step, payments, if(delay < step, payments, 0) AS earlier
        FROM received
        JOIN (SELECT DISTINCT delay FROM received WHERE delay > 0) AS lags (step) ON step <= age AND delay <= step
    )
    GROUP BY payer_id, step
),
months AS (
    SELECT payer_id, served, age, $total(payments) AS paid_to_date FROM received GROUP BY payer_id, served, age
)
SELECT
    m.payer_id, strftime(served, '%Y-%m') AS service_month, paid_to_date,
    coalesce(product(growth), 1) AS development_factor, paid_to_date * development_factor AS expected_paid
FROM months m
LEFT JOIN steps s ON s.payer_id = m.payer_id AND step > age
GROUP BY m.payer_id, served, paid_to_date
