-- Registrations with the cost of their encounters.
SELECT
    patient_id, first_name, last_name,
    (SELECT $total(e.total_claim_cost) FROM silver_encounters_fact e WHERE e.patient_id = p.patient_id)
        AS total_claim_cost
FROM cleaned_patients p
WHERE run_no = 1
