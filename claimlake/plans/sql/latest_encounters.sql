-- Each patient's latest encounter; one without a readable start counts as latest.
SELECT patient AS patient_id, id AS encounter_id, $time(start) AS encounter_date, payer AS payer_id
FROM encounter_cells
WHERE patient IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient ORDER BY encounter_date DESC NULLS FIRST, id DESC NULLS LAST, payer DESC NULLS LAST
) = 1
