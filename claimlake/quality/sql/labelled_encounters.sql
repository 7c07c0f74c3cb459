-- Encounters by payer and class, with labels for missing ones.
SELECT
    coalesce(payer, 'UNASSIGNED') AS payer_id, coalesce(encounterclass, 'Unknown') AS encounter_type,
    count(*) AS row_count
FROM encounter_cells
GROUP BY 1, 2
