-- The row counts of the standard lookups as patients are replaced (stage 2) and encounters added to (stage 3).
WITH people AS (
    SELECT 1 AS stage, id, gender FROM patient_cells
    UNION ALL SELECT unnest([2, 3, 4]), id, gender FROM next_patient_cells
),
visits AS (
    SELECT unnest([1, 2, 3, 4]) AS stage, patient AS id, encounterclass, description FROM encounter_cells
    UNION ALL SELECT unnest([3, 4]), patient, encounterclass, description FROM update_cells
),
listed AS (
    SELECT stage, id, 'patients' AS origin FROM people WHERE gender = 'M'
    UNION ALL SELECT stage, id, 'encounters' FROM visits WHERE encounterclass = 'emergency'
),
found AS (
    SELECT stage, 'join_count' AS query_name FROM people JOIN visits USING (stage, id)
    UNION ALL SELECT stage, 'filter_equals' FROM visits
        WHERE encounterclass = 'outpatient' AND description = 'Patient-initiated visit'
    UNION ALL SELECT stage, 'filter_contains' FROM visits WHERE contains(description, 'Hospitalization')
    UNION ALL SELECT stage, 'union_all' FROM listed
    UNION ALL SELECT stage, 'union_distinct' FROM (SELECT DISTINCT * FROM listed)
)
SELECT stage, query_name, count(found.stage) AS row_count
FROM (SELECT unnest([1, 2, 3, 4]) AS stage, query_name FROM tuned_query_workload)
LEFT JOIN found USING (stage, query_name)
GROUP BY stage, query_name
