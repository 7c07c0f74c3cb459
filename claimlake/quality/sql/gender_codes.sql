-- Gender codes and what they are spelled out as.
SELECT
    code, count(*) AS row_count,
    CASE code WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'O' THEN 'Other' ELSE code END AS gender
FROM (SELECT gender AS code FROM next_patient_cells)
GROUP BY code
