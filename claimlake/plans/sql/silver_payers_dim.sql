-- Payers that have an id and a name.
SELECT id AS payer_id, name AS payer_name, $as_of() AS silver_processing_timestamp
FROM payer_cells
WHERE id IS NOT NULL AND name IS NOT NULL
