-- Runs of a patient's encounters under one payer.
WITH visits AS (
    SELECT patient_id, encounter_date, coalesce(e.payer_id, 'UNASSIGNED') AS payer_id
    FROM silver_encounters_fact e
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, encounter_date ORDER BY encounter_id DESC, e.payer_id DESC NULLS LAST
    ) = 1
),
runs AS (
    SELECT patient_id, payer_id, min(encounter_date) AS valid_from, count(*) AS encounter_count
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date)
                - row_number() OVER (PARTITION BY patient_id, payer_id ORDER BY encounter_date) AS run
        FROM visits
    )
    GROUP BY patient_id, payer_id, run
)
SELECT
    patient_id, row_number() OVER in_order AS period_no, payer_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to, encounter_count
FROM runs
WINDOW in_order AS (PARTITION BY patient_id ORDER BY valid_from)
