-- The latest version of each transaction.
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS source_rows
FROM silver_claims_transactions_fact
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC, transaction_amount DESC, claim_id DESC, procedure_code DESC NULLS LAST,
        transaction_type DESC NULLS LAST
) = 1
