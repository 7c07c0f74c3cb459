-- The size and cost of each patient's part of the join with encounters.
SELECT p.id AS patient_id, count(*) AS pair_count, $total(e.spent) AS total_claim_cost
FROM patient_cells p
JOIN (SELECT patient, $amount(total_claim_cost) AS spent FROM encounter_cells) e ON e.patient = p.id
GROUP BY p.id
