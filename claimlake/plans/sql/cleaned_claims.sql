-- Dated claims of a named patient.
SELECT
    id AS claim_id, patientid AS patient_id, providerid AS provider_id,
    $time(servicedate) AS claim_start_date, $time(lastbilleddatep) AS claim_end_date,
    $amount(outstanding1) AS outstanding_primary, $amount(outstanding2) AS outstanding_secondary,
    $amount(outstandingp) AS outstanding_patient
FROM claim_cells
WHERE id IS NOT NULL AND patientid IS NOT NULL AND claim_start_date IS NOT NULL
