-- Encounters by who owns their payer.
SELECT ownership, count(*) AS encounter_count, $total(e.total_claim_cost) AS total_claim_cost
FROM silver_encounters_fact e
LEFT JOIN payer_cells y ON y.id = e.payer_id AND y.name IS NOT NULL
GROUP BY ownership
