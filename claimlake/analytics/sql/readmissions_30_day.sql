-- Inpatient discharges with the next admission after each.
WITH admissions AS (
    SELECT DISTINCT encounter_id, patient_id, encounter_date, discharge_date
    FROM silver_encounters_fact
    WHERE encounter_type = 'INPATIENT'
)
SELECT *, coalesce(next_admission_date <= discharge_date + INTERVAL 720 HOUR, false) AS readmitted
FROM (
    SELECT
        a.*,
        (
            SELECT min(later.encounter_date)
            FROM admissions later
            WHERE later.patient_id = a.patient_id AND later.encounter_date > a.discharge_date
        ) AS next_admission_date
    FROM admissions a
    WHERE a.discharge_date >= a.encounter_date
)
