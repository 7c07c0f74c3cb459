-- Postings without a claim or a patient.
SELECT 'claim_id' AS column_name, 'not_null' AS rule, chargeid AS row_key, CAST(NULL AS VARCHAR) AS failure_case
FROM transaction_cells WHERE claimid IS NULL
UNION ALL
SELECT 'patient_id', 'not_null', chargeid, NULL FROM transaction_cells WHERE patientid IS NULL
