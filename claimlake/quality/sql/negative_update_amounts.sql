-- Costs and coverages below zero in encounter updates.
SELECT column_name, 'range' AS rule, encounter_id AS row_key, failure_case
FROM stamped_updates UNPIVOT (failure_case FOR column_name IN (total_claim_cost, payer_coverage))
WHERE failure_case < 0
