-- The encounter fact after the newest acceptable update of each id has been applied.
WITH winners AS (
    SELECT * EXCLUDE (received_at, description)
    FROM cleaned_encounter_versions
    WHERE update_id IS NOT NULL AND total_claim_cost >= 0 AND payer_coverage >= 0
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM silver_encounters_fact WHERE encounter_id NOT IN (SELECT encounter_id FROM winners)
UNION ALL BY NAME
SELECT * FROM winners
