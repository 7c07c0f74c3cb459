-- Encounters by provider.
SELECT
    provider_id, count(DISTINCT patient_id) AS total_patients_seen, count(DISTINCT encounter_id) AS total_encounters,
    $total(total_claim_cost) AS total_billed_from_encounters,
    total_billed_from_encounters / total_encounters AS avg_billed_per_encounter, $as_of() AS gold_processing_timestamp
FROM silver_encounters_fact
WHERE provider_id IS NOT NULL
GROUP BY provider_id
