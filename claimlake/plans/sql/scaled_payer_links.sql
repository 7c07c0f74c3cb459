-- Multiplied encounters counted by the multiplied payer they find.
SELECT payer_name, count(*) AS encounter_count
FROM scale_encounters
LEFT JOIN scale_payers USING (payer_id)
GROUP BY payer_name
