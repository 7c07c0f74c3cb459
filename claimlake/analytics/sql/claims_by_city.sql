-- Claims by their patient's city.
SELECT city, count(DISTINCT claim_id) AS claim_count
FROM cleaned_claims
JOIN cleaned_patients USING (patient_id)
WHERE run_no = 1
GROUP BY city
