-- Twenty steps of PageRank over patients' moves between providers.
WITH RECURSIVE visits AS (
    SELECT
        provider_id AS target,
        lag(provider_id) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id, provider_id) AS origin
    FROM silver_encounters_fact
    WHERE provider_id IS NOT NULL
),
moves AS (SELECT * FROM visits WHERE origin <> target),
nodes AS (
    SELECT
        provider_id, count(*) OVER () AS size,
        (SELECT count(*) FROM moves WHERE target = provider_id) AS moves_in,
        (SELECT count(*) FROM moves WHERE origin = provider_id) AS moves_out
    FROM (SELECT DISTINCT target AS provider_id FROM visits)
),
shares AS (
    SELECT origin, target, count(*) / moves_out AS share, size
    FROM moves JOIN nodes ON provider_id = origin
    GROUP BY origin, target, moves_out, size
    UNION ALL
    SELECT provider_id, unnest((SELECT list(provider_id) FROM nodes)), 1 / size, size FROM nodes WHERE moves_out = 0
    UNION ALL
    SELECT provider_id, provider_id, 0, size FROM nodes
),
scores AS (
    SELECT 0 AS step, provider_id, 1 / size AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15 / size + 0.85 * sum(score * share)
    FROM scores JOIN shares ON origin = provider_id
    WHERE step < 20
    GROUP BY step, target, size
)
SELECT provider_id, moves_in, moves_out, score FROM nodes JOIN scores USING (provider_id) WHERE step = 20
