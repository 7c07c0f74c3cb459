-- Names as delivered and in title case.
SELECT delivered, count(*) AS row_count, $title(delivered) AS name
FROM (SELECT unnest(["first", "last"]) AS delivered FROM patient_cells)
WHERE delivered IS NOT NULL
GROUP BY delivered
