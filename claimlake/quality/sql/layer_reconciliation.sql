-- The money in each table, and how far it is from that in the table it comes from.
WITH totals (table_name, origin, row_count, total_amount) AS (
    SELECT 'bronze_claims_transactions', NULL, count(*), $total(billed)
    FROM (SELECT $amount(amount) AS billed FROM transaction_cells)
    UNION ALL
    SELECT 'silver_claims_transactions_fact', 'bronze_claims_transactions', count(*), $total(transaction_amount)
    FROM silver_claims_transactions_fact
    UNION ALL
    SELECT 'gold_procedure_analysis', 'silver_claims_transactions_fact', count(*), $total(total_amount)
    FROM gold_procedure_analysis
    UNION ALL
    SELECT 'silver_claims_fact', 'bronze_claims_transactions', count(*), $total(total_billed_amount)
    FROM silver_claims_fact
    UNION ALL
    SELECT 'gold_patient_monthly_summary', 'silver_claims_fact', count(*), $total(total_billed_amount_month)
    FROM gold_patient_monthly_summary
    UNION ALL
    SELECT 'gold_payer_performance', 'silver_claims_fact', count(*), $total(total_billed_amount)
    FROM gold_payer_performance
    UNION ALL
    SELECT 'gold_encounter_summary', 'silver_claims_fact', count(*), $total(total_billed_amount_encounter)
    FROM gold_encounter_summary
    UNION ALL
    SELECT 'bronze_encounters', NULL, count(*), $total(cost)
    FROM (SELECT $amount(total_claim_cost) AS cost FROM encounter_cells)
    UNION ALL
    SELECT 'silver_encounters_fact', 'bronze_encounters', count(*), $total(total_claim_cost)
    FROM silver_encounters_fact
    UNION ALL
    SELECT 'gold_provider_activity_summary', 'silver_encounters_fact', count(*), $total(total_billed_from_encounters)
    FROM gold_provider_activity_summary
)
SELECT t.*, CAST($exact(t.total_amount) - $exact(o.total_amount) AS DOUBLE) AS difference
FROM totals t
LEFT JOIN totals o ON o.table_name = t.origin
