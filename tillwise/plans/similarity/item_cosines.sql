-- The cosine of every two products with a buyer in common, in both directions and ranked.
-- uses: customer_product_quantities
WITH cells AS (
    SELECT *, sqrt(sum(quantity ^ 2) OVER (PARTITION BY stock_code)) AS length FROM customer_product_quantities
), pairs AS (
    SELECT
        a.stock_code,
        b.stock_code AS recommended,
        sum(a.quantity * b.quantity) / max(a.length * b.length) AS similarity
    FROM cells AS a JOIN cells AS b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY round(similarity, 9) DESC, recommended)::INT AS rec_rank
FROM pairs
