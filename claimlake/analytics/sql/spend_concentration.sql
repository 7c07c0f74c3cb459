-- Patients ranked by billed amount, with the running share of the whole.
SELECT
    patient_id, CAST(billed AS DOUBLE) AS total_billed_amount, rank() OVER (ORDER BY billed DESC) AS spend_rank,
    coalesce(sum(billed) OVER (ORDER BY billed DESC) / nullif(sum(billed) OVER (), 0), 0) AS cumulative_share
FROM (SELECT patient_id, sum($exact(total_billed_amount)) AS billed FROM silver_claims_fact GROUP BY patient_id)
