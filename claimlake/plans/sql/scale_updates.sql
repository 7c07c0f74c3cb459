-- A hundred numbered copies of each encounter update.
SELECT
    update_id, received_at, prefix || id AS encounter_id, start AS encounter_date, stop AS discharge_date,
    prefix || patient AS patient_id, provider AS provider_id, prefix || payer AS payer_id,
    encounterclass AS encounter_type, description, total_claim_cost, payer_coverage
FROM (SELECT *, unnest(generate_series(1, 100)) || '_' AS prefix FROM update_cells)
