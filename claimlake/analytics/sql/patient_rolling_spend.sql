-- Each patient's months joined to the eleven before them.
WITH months AS (
    SELECT patient_id, date_trunc('month', claim_start_date) AS began, $total(total_billed_amount) AS billed
    FROM silver_claims_fact
    GROUP BY 1, 2
)
SELECT
    m.patient_id, strftime(m.began, '%Y-%m') AS year_month, m.billed AS billed_month,
    coalesce(max(past.billed) FILTER (past.began = m.began - INTERVAL 1 MONTH), 0) AS billed_previous_month,
    $total(past.billed) AS billed_12_months, count(*) AS active_months
FROM months m
JOIN months past ON past.patient_id = m.patient_id AND past.began BETWEEN m.began - INTERVAL 11 MONTH AND m.began
GROUP BY m.patient_id, m.began, m.billed
