-- Registrations by age and gender.
SELECT age, gender, count(*) AS patient_count FROM cleaned_patients WHERE run_no = 1 GROUP BY age, gender
