-- Typed visits and stays.
SELECT
    encounter_id, patient_id, provider_id, payer_id, encounter_date, discharge_date, encounter_type,
    length_of_stay_days, total_claim_cost, payer_coverage, silver_processing_timestamp
FROM cleaned_encounter_versions
WHERE update_id IS NULL
