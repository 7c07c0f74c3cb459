-- Encounters of a class that was not agreed on.
SELECT 'encounter_type' AS column_name, 'allowed' AS rule, id AS row_key, encounterclass AS failure_case
FROM encounter_cells
WHERE encounterclass NOT IN (
    'ambulatory', 'outpatient', 'wellness', 'emergency', 'inpatient', 'urgentcare', 'virtual', 'home', 'hospice'
)
