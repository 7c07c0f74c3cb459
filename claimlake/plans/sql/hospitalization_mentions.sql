-- Encounters whose description has the exact text.
SELECT encounter_id FROM renamed_encounters WHERE contains(description, 'Hospitalization')
