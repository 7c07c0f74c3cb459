-- Distinct patients and providers per payer.
SELECT payer_id, count(DISTINCT patient_id) AS patient_count, count(DISTINCT provider_id) AS provider_count
FROM silver_encounters_fact
WHERE payer_id IS NOT NULL
GROUP BY payer_id
