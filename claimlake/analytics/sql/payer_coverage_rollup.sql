-- Cost and coverage by payer, type and year, with subtotals.
SELECT
    CAST(3 - grouping(payer) - grouping(encounter_type) - grouping(service_year) AS INTEGER) AS depth,
    payer AS payer_id, encounter_type, service_year, count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count, $total(e.total_claim_cost) AS total_claim_cost,
    $total(e.payer_coverage) AS payer_coverage,
    coalesce($total(e.payer_coverage) / nullif($total(e.total_claim_cost), 0), 0) AS coverage_rate
FROM (
    SELECT *, coalesce(payer_id, 'UNASSIGNED') AS payer, CAST(year(encounter_date) AS INTEGER) AS service_year
    FROM silver_encounters_fact
) e
GROUP BY ROLLUP (payer, encounter_type, service_year)
HAVING count(*) > 0
