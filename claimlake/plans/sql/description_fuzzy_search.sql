-- Every word of every description scored against the search word by its trigrams.
WITH words AS (
    SELECT DISTINCT description, unnest(regexp_extract_all(lower(description), '[\pL\pN]+')) AS word
    FROM encounter_cells
),
trigrams AS (
    SELECT
        description, word,
        list_distinct([substr('  ' || word || ' ', i, 3) FOR i IN generate_series(1, length(word) + 1)]) AS own,
        list_distinct([substr('  hospitalization ', i, 3) FOR i IN generate_series(1, 16)]) AS wanted
    FROM words
),
best AS (
    SELECT description, word, len(list_intersect(own, wanted)) / len(list_distinct(own || wanted)) AS score
    FROM trigrams
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY score DESC, word) = 1
)
SELECT id AS encounter_id, word AS matched_word, score
FROM encounter_cells
JOIN best USING (description)
WHERE score >= 0.3
