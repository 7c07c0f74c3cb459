-- Encounters by type and length.
SELECT encounter_type, length_of_stay_days, count(*) AS encounter_count FROM silver_encounters_fact GROUP BY 1, 2
