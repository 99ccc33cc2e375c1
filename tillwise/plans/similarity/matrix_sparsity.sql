-- uses: customer_product_quantities
SELECT
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products,
    count(*) AS filled_cells,
    1 - filled_cells / nullif(customers * products, 0) AS sparsity
FROM customer_product_quantities
