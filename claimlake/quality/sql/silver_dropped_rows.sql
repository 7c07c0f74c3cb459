-- Source rows counted by the first reason for which silver drops them.
SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT 'patients' AS table_name, CASE
        WHEN id IS NULL THEN 'missing_id' WHEN birthdate IS NULL THEN 'missing_birthdate'
        WHEN "first" IS NULL THEN 'missing_first' WHEN "last" IS NULL THEN 'missing_last' ELSE 'kept'
    END AS outcome
    FROM patient_cells
    UNION ALL
    SELECT 'payers', CASE WHEN id IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'missing_name' ELSE 'kept' END
    FROM payer_cells
    UNION ALL
    SELECT 'encounters', CASE
        WHEN id IS NULL THEN 'missing_id' WHEN patient IS NULL THEN 'missing_patient'
        WHEN start IS NULL THEN 'missing_start' WHEN $time(start) IS NULL THEN 'unreadable_start' ELSE 'kept'
    END
    FROM encounter_cells
    UNION ALL
    SELECT 'claims', CASE
        WHEN id IS NULL THEN 'missing_id' WHEN patientid IS NULL THEN 'missing_patientid'
        WHEN servicedate IS NULL THEN 'missing_servicedate'
        WHEN $time(servicedate) IS NULL THEN 'unreadable_servicedate' ELSE 'kept'
    END
    FROM claim_cells
    UNION ALL
    SELECT 'claims_transactions', CASE
        WHEN chargeid IS NULL THEN 'missing_chargeid' WHEN claimid IS NULL THEN 'missing_claimid'
        WHEN fromdate IS NULL THEN 'missing_fromdate'
        WHEN $time(fromdate) IS NULL THEN 'unreadable_fromdate' ELSE 'kept'
    END
    FROM transaction_cells
)
GROUP BY table_name, outcome
