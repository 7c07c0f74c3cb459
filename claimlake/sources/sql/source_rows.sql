-- Every row of the five sources as a list of cells, of which the first is its key.
SELECT 'patients' AS table_name, list_value(*COLUMNS(*)) AS cells FROM patient_cells
UNION ALL SELECT 'payers', list_value(*COLUMNS(*)) FROM payer_cells
UNION ALL SELECT 'encounters', list_value(*COLUMNS(*)) FROM encounter_cells
UNION ALL SELECT 'claims', list_value(*COLUMNS(*)) FROM claim_cells
UNION ALL SELECT 'claims_transactions', list_value(*COLUMNS(*)) FROM transaction_cells
