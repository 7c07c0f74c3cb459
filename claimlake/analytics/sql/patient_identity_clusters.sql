-- Every id with all the ids that it can reach through shared traits.
WITH RECURSIVE traits AS (
    SELECT id, [card_no] AS trait FROM patient_cells WHERE card_no IS NOT NULL
    UNION
    SELECT id, [lower(trim("first", ' ')), lower(trim("last", ' ')), CAST(born AS VARCHAR)]
    FROM (SELECT *, $time(birthdate) AS born FROM patient_cells)
    WHERE "first" IS NOT NULL AND "last" IS NOT NULL AND born IS NOT NULL
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (trait) WHERE a.id <> b.id),
reach AS (
    SELECT id, id AS other FROM patient_cells WHERE id IS NOT NULL
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id AS patient_id, min(other) AS person_id, count(*) AS registration_count FROM reach GROUP BY id
