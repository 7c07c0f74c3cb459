-- The next extract of patients with missing cells as null.
SELECT $cells() FROM patients_next
