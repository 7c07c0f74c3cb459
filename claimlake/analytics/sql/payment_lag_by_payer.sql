-- Days from service to first payment, under each patient's latest payer.
WITH first_payments AS (
    SELECT claimid AS claim_id, min($time(fromdate)) AS paid_at
    FROM transaction_cells
    WHERE $amount(payments) > 0
    GROUP BY claimid
),
lags AS (
    SELECT
        coalesce(payer_id, 'UNASSIGNED') AS payer_id,
        CASE WHEN paid_at IS NOT NULL THEN
            CAST(greatest(floor((epoch_us(paid_at) - epoch_us(claim_start_date)) / 86400e6), 0) AS BIGINT)
        END AS waited
    FROM cleaned_claims
    LEFT JOIN first_payments USING (claim_id)
    LEFT JOIN latest_encounters USING (patient_id)
)
SELECT
    payer_id, count(*) AS claim_count, count(waited) AS paid_count,
    list_sort(list(waited))[(count(waited) + 1) // 2] AS median_days,
    list_sort(list(waited))[(9 * count(waited) + 9) // 10] AS p90_days
FROM lags
GROUP BY payer_id
