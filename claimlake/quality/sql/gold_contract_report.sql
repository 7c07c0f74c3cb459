-- Violations of each gold rule. A count is named "<column> <rule>".
SELECT table_name, split_part(test, ' ', 1) AS column_name, split_part(test, ' ', 2) AS rule, checked_rows, violations
FROM (
    SELECT
        'gold_patient_monthly_summary' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS '\0 not_null',
        count(CASE WHEN COLUMNS('(?:total|avg)_.*') < 0 THEN 1 END) AS '\0 range',
        count(*) FILTER (NOT regexp_full_match(year_month, '\d{4}-\d{2}')) AS "year_month pattern"
    FROM gold_patient_monthly_summary
    UNION ALL BY NAME
    SELECT
        'gold_payer_performance' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS '\0 not_null',
        count(CASE WHEN COLUMNS('(?:total|avg)_.*') < 0 THEN 1 END) AS '\0 range'
    FROM gold_payer_performance
    UNION ALL BY NAME
    SELECT
        'gold_encounter_summary' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(* EXCLUDE (copies))) AS '\0 not_null',
        count(CASE WHEN COLUMNS('(?:total|length)_.*') < 0 THEN 1 END) AS '\0 range',
        count(*) FILTER (copies > 1) AS "encounter_id unique"
    FROM (
        SELECT
            encounter_id, patient_id, encounter_date, length_of_stay_days, total_billed_amount_encounter,
            gold_processing_timestamp, count(*) OVER (PARTITION BY encounter_id) AS copies
        FROM gold_encounter_summary
    )
    UNION ALL BY NAME
    SELECT
        'gold_procedure_analysis' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS '\0 not_null',
        count(*) FILTER (transaction_count < 0) AS "transaction_count range"
    FROM gold_procedure_analysis
    UNION ALL BY NAME
    SELECT
        'gold_provider_activity_summary' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS '\0 not_null',
        count(CASE WHEN COLUMNS('(?:total|avg)_.*') < 0 THEN 1 END) AS '\0 range'
    FROM gold_provider_activity_summary
)
UNPIVOT (violations FOR test IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
