-- The silver tables that each mart reads.
SELECT * FROM (
    VALUES
        ('gold_patient_monthly_summary', 'silver_claims_fact'),
        ('gold_patient_monthly_summary', 'silver_patients_dim'),
        ('gold_payer_performance', 'silver_claims_fact'),
        ('gold_payer_performance', 'silver_patients_dim'),
        ('gold_encounter_summary', 'silver_encounters_fact'),
        ('gold_encounter_summary', 'silver_claims_fact'),
        ('gold_procedure_analysis', 'silver_claims_transactions_fact'),
        ('gold_provider_activity_summary', 'silver_encounters_fact')
) AS needs (mart, silver_table)
