-- uses: customer_product_quantities
WITH cells AS (
    SELECT *, sqrt(sum(quantity ^ 2) OVER (PARTITION BY customer_id)) AS length FROM customer_product_quantities
), pairs AS (
    SELECT
        a.customer_id,
        b.customer_id AS neighbour_id,
        sum(a.quantity * b.quantity) / max(a.length * b.length) AS similarity
    FROM cells AS a JOIN cells AS b ON a.stock_code = b.stock_code AND a.customer_id <> b.customer_id
    WHERE a.customer_id IN (SELECT customer_id FROM campaign_targets)
    GROUP BY a.customer_id, b.customer_id
)
SELECT
    customer_id,
    row_number() OVER best_first::INT AS neighbour_rank,
    neighbour_id,
    similarity
FROM pairs
WINDOW best_first AS (PARTITION BY customer_id ORDER BY round(similarity, 9) DESC, neighbour_id)
QUALIFY neighbour_rank <= 10
