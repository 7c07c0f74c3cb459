-- Emergencies and patient-initiated outpatient visits.
SELECT encounter_id, patient_id, encounter_type, description
FROM renamed_encounters
WHERE encounter_type = 'emergency' OR (encounter_type = 'outpatient' AND description = 'Patient-initiated visit')
