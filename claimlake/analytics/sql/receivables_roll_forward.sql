-- Each provider's monthly postings, with the balance before and after them.
WITH months AS (
    SELECT
        coalesce(provider_id, 'UNASSIGNED') AS provider_id, strftime(transaction_date, '%Y-%m') AS year_month,
        sum(if(transaction_type = 'CHARGE', $exact(transaction_amount), 0)) AS charges,
        sum(if(transaction_type = 'CHARGE', 0, $exact(transaction_amount))) AS adjustments,
        sum($exact(payments)) AS received,
        sum($exact(transaction_amount) - $exact(payments)) AS net
    FROM cleaned_postings
    WHERE coalesce(transaction_type, '') NOT IN ('TRANSFERIN', 'TRANSFEROUT')
    GROUP BY 1, 2
)
SELECT
    provider_id, year_month, CAST(sum(net) OVER so_far - net AS DOUBLE) AS opening_balance,
    CAST(charges AS DOUBLE) AS charged, CAST(adjustments AS DOUBLE) AS adjusted, CAST(received AS DOUBLE) AS paid,
    CAST(sum(net) OVER so_far AS DOUBLE) AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY provider_id ORDER BY year_month)
