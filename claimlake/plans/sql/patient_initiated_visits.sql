-- Outpatient encounters that patients asked for.
SELECT * FROM renamed_encounters WHERE encounter_type = 'outpatient' AND description = 'Patient-initiated visit'
