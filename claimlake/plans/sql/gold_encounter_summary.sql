-- Each encounter with the claims of its patient that start during it.
SELECT
    e.*,
    (
        SELECT $total(total_billed_amount)
        FROM silver_claims_fact c
        WHERE c.patient_id = e.patient_id
            AND c.claim_start_date BETWEEN e.encounter_date AND coalesce(e.discharge_date, $as_of())
    ) AS total_billed_amount_encounter,
    $as_of() AS gold_processing_timestamp
FROM silver_encounters_fact e
