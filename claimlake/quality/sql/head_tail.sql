-- The first and last two rows of each source by key.
WITH lines AS (
    SELECT table_name, cells[1] AS row_id, array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM source_rows
    WHERE cells[1] IS NOT NULL
)
SELECT table_name, side, CAST(place AS INTEGER) AS "position", row_id, row_text
FROM (
    SELECT *, 'head' AS side, row_number() OVER (PARTITION BY table_name ORDER BY row_id, row_text) AS place FROM lines
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY table_name ORDER BY row_id DESC, row_text DESC) FROM lines
)
WHERE place <= 2
