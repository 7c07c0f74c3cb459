-- Encounters, with a null update_id, and their updates, cleaned alike.
SELECT
    *,
    greatest((epoch_us(discharge_date) - epoch_us(encounter_date)) // 86400000000, 0) AS length_of_stay_days,
    $as_of() AS silver_processing_timestamp
FROM (
    SELECT
        update_id, received_at, id AS encounter_id, $time(start) AS encounter_date, $time(stop) AS discharge_date,
        patient AS patient_id, provider AS provider_id, payer AS payer_id,
        coalesce(upper(encounterclass), 'UNKNOWN') AS encounter_type, description,
        $amount(total_claim_cost) AS total_claim_cost, $amount(payer_coverage) AS payer_coverage
    FROM (SELECT * FROM encounter_cells UNION ALL BY NAME SELECT * FROM update_cells)
)
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
