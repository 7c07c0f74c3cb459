-- Postings' amounts by the shape in which they are written.
SELECT
    regexp_replace(amount, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
    count(*) FILTER ($is_number(amount)) AS number_count, $total(parsed) AS total_amount
FROM (SELECT amount, $amount(amount) AS parsed FROM transaction_cells)
GROUP BY shape
