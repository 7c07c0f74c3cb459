-- Each claim with the last-begun stay that it falls in.
SELECT
    claim_id, c.patient_id, claim_start_date, encounter_id,
    count(encounter_id) OVER (PARTITION BY row_no) AS stay_count
FROM (SELECT *, row_number() OVER () AS row_no FROM cleaned_claims) c
LEFT JOIN silver_encounters_fact e
    ON e.patient_id = c.patient_id AND claim_start_date BETWEEN encounter_date AND coalesce(discharge_date, $as_of())
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY encounter_date DESC, encounter_id DESC) = 1
