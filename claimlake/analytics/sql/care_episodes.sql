-- Stays merged where they overlap or touch. An episode begins at a start that no earlier stay reaches.
WITH spans AS (
    SELECT
        patient_id, encounter_date AS began, greatest(encounter_date, coalesce(discharge_date, $as_of())) AS ended,
        total_claim_cost
    FROM silver_encounters_fact
),
beginnings AS (
    SELECT DISTINCT patient_id, began
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans o WHERE o.patient_id = s.patient_id AND o.began < s.began AND o.ended >= s.began
    )
)
SELECT
    s.patient_id, row_number() OVER (PARTITION BY s.patient_id ORDER BY b.began) AS episode_no,
    b.began AS episode_start, max(s.ended) AS episode_end, count(*) AS encounter_count,
    $total(s.total_claim_cost) AS total_claim_cost
FROM spans s
ASOF JOIN beginnings b ON b.patient_id = s.patient_id AND s.began >= b.began
GROUP BY s.patient_id, b.began
