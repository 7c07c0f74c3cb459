-- The size of the join of patients with encounters.
SELECT count(*) AS pair_count FROM patient_cells p JOIN encounter_cells e ON e.patient = p.id
