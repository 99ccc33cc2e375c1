-- uses: hybrid_lists
WITH shown AS (
    SELECT unnest([method, 'all']) AS method, customer_id, code, product_catalog.*
    FROM (SELECT *, unnest(products) AS code FROM hybrid_lists WHERE request_id IS NULL)
    LEFT JOIN product_catalog ON stock_code = code
)
SELECT
    method,
    count(DISTINCT customer_id) AS customers,
    count(*) AS slots,
    count(DISTINCT code) AS distinct_products,
    count(DISTINCT stock_code) / (SELECT greatest(count(*), 1) FROM product_catalog) AS catalog_coverage,
    max(times_shown) / count(*) AS top_product_share,
    count(DISTINCT (customer_id, department)) FILTER (department IS NOT NULL) / customers AS mean_departments
FROM (SELECT *, count(*) OVER (PARTITION BY method, code) AS times_shown FROM shown)
GROUP BY method
