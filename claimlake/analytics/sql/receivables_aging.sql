-- Unpaid claims by provider and days since the last bill.
SELECT
    coalesce(provider_id, 'UNASSIGNED') AS provider_id,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band,
    count(DISTINCT claim_id) AS claim_count, $total(outstanding_primary) AS outstanding_primary,
    $total(outstanding_secondary) AS outstanding_secondary, $total(outstanding_patient) AS outstanding_patient
FROM (
    SELECT *, floor((epoch_us($as_of()) - epoch_us(coalesce(claim_end_date, claim_start_date))) / 86400e6) AS age
    FROM cleaned_claims
    WHERE outstanding_primary > 0 OR outstanding_secondary > 0 OR outstanding_patient > 0
)
GROUP BY 1, 2
