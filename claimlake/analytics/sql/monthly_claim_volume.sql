-- Claims by month.
SELECT strftime(claim_start_date, '%Y-%m') AS year_month, count(*) AS claim_count FROM cleaned_claims GROUP BY 1
