-- Claims totalled under the payer of the last encounter at or before each.
SELECT
    coalesce(payer, 'UNASSIGNED') AS payer_id, count(DISTINCT claim_id) AS total_claims_count,
    $total(total_billed_amount) AS total_billed_amount, $total(total_paid_amount) AS total_paid_amount
FROM (
    SELECT
        c.*,
        (
            SELECT e.payer_id
            FROM silver_encounters_fact e
            WHERE e.patient_id = c.patient_id AND e.encounter_date <= c.claim_start_date
            ORDER BY e.encounter_date DESC, e.encounter_id DESC, e.payer_id DESC NULLS LAST
            LIMIT 1
        ) AS payer
    FROM silver_claims_fact c
)
GROUP BY 1
