-- Patients and providers who have met.
SELECT DISTINCT patient_id, provider_id FROM silver_encounters_fact WHERE provider_id IS NOT NULL
