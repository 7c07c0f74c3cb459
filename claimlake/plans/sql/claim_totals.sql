-- The totals of all postings on each claim, whatever else they lack.
SELECT
    claimid AS claim_id, count(*) AS transaction_count, $total(billed) AS total_billed_amount,
    $total(paid) AS total_paid_amount, $total(owed) AS patient_responsibility_amount
FROM (
    SELECT claimid, $amount(amount) AS billed, $amount(payments) AS paid, $amount(outstanding) AS owed
    FROM transaction_cells
)
WHERE claimid IS NOT NULL
GROUP BY claimid
