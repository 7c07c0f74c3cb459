-- Keys that occur more than once, and how many different rows carry them.
SELECT table_name, cells[1] AS key_value, count(*) AS row_count, count(DISTINCT cells) AS version_count
FROM source_rows
WHERE cells[1] IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
