-- Each payer's members at the end of every month, and what it covered in that month.
WITH members AS (
    SELECT payer_id, first_day, count(*) AS member_count
    FROM (
        SELECT *, unnest(range(date_trunc('month', valid_from), $as_of(), INTERVAL 1 MONTH)) AS first_day
        FROM patient_payer_history
    )
    WHERE valid_to IS NULL OR valid_to >= first_day + INTERVAL 1 MONTH
    GROUP BY payer_id, first_day
),
visits AS (
    SELECT
        coalesce(payer_id, 'UNASSIGNED') AS payer_id, date_trunc('month', encounter_date) AS first_day,
        count(*) AS encounter_count, $total(payer_coverage) AS covered
    FROM silver_encounters_fact
    WHERE encounter_date < $as_of()
    GROUP BY 1, 2
)
SELECT
    payer_id, strftime(first_day, '%Y-%m') AS year_month, coalesce(member_count, 0) AS member_count,
    coalesce(encounter_count, 0) AS encounter_count, coalesce(covered, 0) AS payer_coverage,
    coalesce(covered / member_count, 0) AS coverage_per_member
FROM members
FULL JOIN visits USING (payer_id, first_day)
