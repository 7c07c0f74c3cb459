-- The monthly provider mart rebuilt in full from the corrected encounters.
WITH winners AS (SELECT * FROM encounters_upsert WHERE update_id IS NOT NULL),
touched AS (
    SELECT strftime(encounter_date, '%Y-%m') AS month FROM winners
    UNION
    SELECT strftime(encounter_date, '%Y-%m') FROM silver_encounters_fact SEMI JOIN winners USING (encounter_id)
)
SELECT *, year_month IN (SELECT month FROM touched) AS rewritten
FROM (
    SELECT
        strftime(encounter_date, '%Y-%m') AS year_month, provider_id, count(DISTINCT patient_id) AS total_patients_seen,
        count(DISTINCT encounter_id) AS total_encounters, $total(total_claim_cost) AS total_billed
    FROM encounters_upsert
    WHERE provider_id IS NOT NULL
    GROUP BY 1, 2
)
