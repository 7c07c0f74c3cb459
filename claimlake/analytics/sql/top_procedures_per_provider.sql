-- Each provider's three procedures with the largest charges.
SELECT
    provider_id,
    CAST(row_number() OVER (PARTITION BY provider_id ORDER BY total_amount DESC, procedure_code) AS INTEGER)
        AS "position",
    procedure_code, transaction_count, total_amount
FROM (
    SELECT
        provider_id, procedure_code, count(DISTINCT transaction_id) AS transaction_count,
        $total(transaction_amount) AS total_amount
    FROM coded_charges
    WHERE provider_id IS NOT NULL
    GROUP BY provider_id, procedure_code
)
QUALIFY "position" <= 3
