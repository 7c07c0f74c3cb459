-- A hundred numbered copies of each encounter.
SELECT * EXCLUDE (prefix)
    REPLACE (prefix || encounter_id AS encounter_id, prefix || patient_id AS patient_id, prefix || payer_id AS payer_id)
FROM (SELECT *, unnest(generate_series(1, 100)) || '_' AS prefix FROM silver_encounters_fact)
