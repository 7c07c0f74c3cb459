-- The patient dimension of the current extract.
SELECT * EXCLUDE (run_no) FROM patient_dimension_runs WHERE run_no = 1
