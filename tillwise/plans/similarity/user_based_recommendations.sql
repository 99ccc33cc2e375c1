-- uses: customer_product_quantities, similar_customers
WITH scores AS (
    SELECT similar_customers.customer_id, stock_code, sum(quantity)::BIGINT AS score
    FROM similar_customers JOIN customer_product_quantities AS cells ON cells.customer_id = neighbour_id
    GROUP BY ALL
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code)::INT AS rec_rank,
    stock_code,
    score
FROM scores ANTI JOIN customer_product_quantities USING (customer_id, stock_code)
QUALIFY rec_rank <= 5
