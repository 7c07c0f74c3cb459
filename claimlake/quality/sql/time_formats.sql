-- Encounters' starts by the shape in which they are written.
SELECT
    regexp_replace(start, '[0-9]', '9', 'g') AS shape, count(*) AS row_count, count(parsed) AS readable_count,
    min(parsed) AS earliest, max(parsed) AS latest
FROM (SELECT start, $time(start) AS parsed FROM encounter_cells)
GROUP BY shape
