-- Each patient's claims by month, once for every name they go by.
SELECT *, $as_of() AS gold_processing_timestamp
FROM (
    SELECT
        patient_id, strftime(claim_start_date, '%Y-%m') AS year_month, count(DISTINCT claim_id) AS total_claims_count,
        $total(total_billed_amount) AS total_billed_amount_month, $total(total_paid_amount) AS total_paid_amount_month,
        total_billed_amount_month / total_claims_count AS avg_claim_value_month
    FROM silver_claims_fact
    GROUP BY 1, 2
)
LEFT JOIN (SELECT DISTINCT patient_id, first_name, last_name FROM silver_patients_dim) USING (patient_id)
