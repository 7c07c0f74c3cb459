-- Male patients, and the patient of every emergency encounter.
SELECT id, 'patients' AS source FROM patient_cells WHERE gender = 'M'
UNION ALL
SELECT patient, 'encounters' FROM encounter_cells WHERE encounterclass = 'emergency'
