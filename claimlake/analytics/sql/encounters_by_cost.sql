-- Encounters with their cost.
SELECT encounter_id, patient_id, encounter_type, total_claim_cost FROM silver_encounters_fact
