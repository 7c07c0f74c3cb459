-- Cleaned encounter updates with the run time.
SELECT * FROM cleaned_encounter_versions WHERE update_id IS NOT NULL
