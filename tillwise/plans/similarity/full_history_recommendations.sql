-- uses: customer_product_quantities, customer_segments, similar_items
WITH scores AS (
    SELECT customer_id, recommended AS stock_code, sum(similarity) AS score
    FROM customer_segments JOIN customer_product_quantities USING (customer_id) JOIN similar_items USING (stock_code)
    WHERE stage = 'established'
    GROUP BY customer_id, recommended
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, stock_code)::INT AS rec_rank,
    stock_code,
    score
FROM scores ANTI JOIN customer_product_quantities USING (customer_id, stock_code)
QUALIFY rec_rank <= 5
