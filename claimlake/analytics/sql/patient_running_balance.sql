-- Postings with the running sum of their effect on the patient's account.
SELECT
    patient_id, transaction_id, transaction_date, CAST(net AS DOUBLE) AS net_change,
    CAST(sum(net) OVER (PARTITION BY patient_id ORDER BY transaction_date) AS DOUBLE) AS balance
FROM (
    SELECT
        *,
        if(transaction_type IN ('TRANSFERIN', 'TRANSFEROUT'), 0, $exact(transaction_amount) - $exact(payments)) AS net
    FROM cleaned_postings
)
WHERE patient_id IS NOT NULL
