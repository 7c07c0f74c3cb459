-- Charges more than three interquartile ranges above the upper quartile.
WITH priced AS (
    SELECT transaction_id, procedure_code, transaction_amount AS amount FROM coded_charges WHERE transaction_amount > 0
),
usual AS (
    SELECT
        procedure_code, list_sort(list(amount))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(amount))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced
    GROUP BY procedure_code
    HAVING count(*) >= 20
)
SELECT *
FROM priced
JOIN usual USING (procedure_code)
WHERE $exact(amount) > $exact(upper_quartile) + 3 * ($exact(upper_quartile) - $exact(lower_quartile))
