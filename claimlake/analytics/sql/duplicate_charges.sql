-- Equal charges on one day under different ids.
SELECT
    patient_id, provider_id, procedure_code, CAST(transaction_date AS DATE) AS service_day,
    CAST(price AS DOUBLE) AS amount, count(DISTINCT transaction_id) AS charge_count,
    min(transaction_id) AS first_transaction_id, CAST(price * (charge_count - 1) AS DOUBLE) AS excess_amount
FROM (SELECT *, $exact(transaction_amount) AS price FROM coded_charges)
WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND transaction_amount > 0
GROUP BY patient_id, provider_id, procedure_code, service_day, price
HAVING charge_count > 1
