-- Encounters under their bronze names.
SELECT
    id AS encounter_id, start AS encounter_date, stop AS discharge_date, patient AS patient_id,
    provider AS provider_id, payer AS payer_id, encounterclass AS encounter_type, description,
    total_claim_cost, payer_coverage
FROM encounter_cells
