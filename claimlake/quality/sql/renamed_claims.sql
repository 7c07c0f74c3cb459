-- Claims under their bronze names, cells untouched.
SELECT
    id AS claim_id, patientid AS patient_id, providerid AS provider_id, servicedate AS claim_start_date,
    lastbilleddatep AS claim_end_date, outstanding1 AS outstanding_primary, outstanding2 AS outstanding_secondary,
    outstandingp AS outstanding_patient
FROM claims
