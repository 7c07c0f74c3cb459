-- Violations of each silver rule. A count is named "<column> <rule>".
SELECT table_name, split_part(test, ' ', 1) AS column_name, split_part(test, ' ', 2) AS rule, checked_rows, violations
FROM (
    SELECT
        'silver_patients_dim' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies, payer_id))) AS '\0 not_null',
        count(*) FILTER (copies > 1) AS "patient_id unique",
        count(*) FILTER (age NOT BETWEEN 0 AND 120) AS "age range",
        count(*) FILTER (gender NOT IN ('Male', 'Female', 'Other', 'Unknown')) AS "gender allowed"
    FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS copies FROM silver_patients_dim)
    UNION ALL BY NAME
    SELECT
        'silver_payers_dim' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies))) AS '\0 not_null',
        count(*) FILTER (copies > 1) AS "payer_id unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY payer_id) AS copies FROM silver_payers_dim)
    UNION ALL BY NAME
    SELECT
        'silver_encounters_fact' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies, provider_id, payer_id, discharge_date, encounter_type)))
            AS '\0 not_null',
        count(*) FILTER (copies > 1) AS "encounter_id unique",
        count(*) FILTER (length_of_stay_days < 0) AS "length_of_stay_days range",
        count(*) FILTER (total_claim_cost < 0) AS "total_claim_cost range",
        count(*) FILTER (payer_coverage < 0) AS "payer_coverage range"
    FROM (SELECT *, count(*) OVER (PARTITION BY encounter_id) AS copies FROM silver_encounters_fact)
    UNION ALL BY NAME
    SELECT
        'silver_claims_fact' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies, provider_id, claim_end_date))) AS '\0 not_null',
        count(*) FILTER (copies > 1) AS "claim_id unique",
        count(CASE WHEN COLUMNS('.*_amount') < 0 THEN 1 END) AS '\0 range'
    FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM silver_claims_fact)
    UNION ALL BY NAME
    SELECT
        'silver_claims_transactions_fact' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies, procedure_code, transaction_type))) AS '\0 not_null',
        count(*) FILTER (copies > 1) AS "transaction_id unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM silver_claims_transactions_fact)
)
UNPIVOT (violations FOR test IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
