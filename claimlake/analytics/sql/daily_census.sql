-- Every stay expanded into the days that it covers.
WITH spans AS (
    SELECT
        encounter_type, CAST(encounter_date AS DATE) AS first_day,
        CASE WHEN discharge_date IS NOT NULL THEN CAST(greatest(encounter_date, discharge_date) AS DATE) END AS last_day
    FROM silver_encounters_fact
    WHERE encounter_date < $as_of()
)
SELECT
    encounter_type, CAST(covered AS DATE) AS census_day, count(*) AS active_count,
    count(*) FILTER (covered = first_day) AS admissions, count(*) FILTER (covered = last_day) AS discharges
FROM (
    SELECT *, unnest(generate_series(first_day, least(last_day, $as_of() - INTERVAL 1 DAY), INTERVAL 1 DAY)) AS covered
    FROM spans
)
GROUP BY 1, 2
