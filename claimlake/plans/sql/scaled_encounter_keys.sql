-- The keys of each encounter in the first copy.
SELECT
    encounter_id, '1_' || encounter_id AS scaled_encounter_id, '1_' || patient_id AS scaled_patient_id,
    '1_' || payer_id AS scaled_payer_id
FROM silver_encounters_fact
