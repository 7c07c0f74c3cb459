-- Registrations with every required cell.
SELECT
    id AS patient_id, birthdate AS date_of_birth, "first" AS first_name, "last" AS last_name, gender, card_no, address,
    city, zip, income
FROM patient_cells
WHERE id IS NOT NULL AND birthdate IS NOT NULL AND "first" IS NOT NULL AND "last" IS NOT NULL
