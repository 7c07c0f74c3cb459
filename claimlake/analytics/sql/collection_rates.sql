-- The paid share of each claim.
SELECT
    claim_id, total_billed_amount, total_paid_amount,
    coalesce(total_paid_amount / nullif(total_billed_amount, 0), 0) AS collection_rate
FROM silver_claims_fact
