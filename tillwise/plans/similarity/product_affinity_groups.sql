-- uses: customer_product_quantities, similar_items
WITH RECURSIVE mutual AS (
    SELECT stock_code, recommended FROM similar_items INTERSECT SELECT recommended, stock_code FROM similar_items
), reached (origin, stock_code) AS (
    SELECT stock_code, stock_code FROM customer_product_quantities
    UNION
    SELECT origin, recommended FROM reached JOIN mutual USING (stock_code) WHERE recommended > origin
), grouped AS (
    SELECT stock_code, min(origin) AS group_code FROM reached GROUP BY stock_code
)
SELECT
    *,
    count(*) OVER (PARTITION BY group_code) AS group_size,
    (SELECT count(*) FROM mutual WHERE mutual.stock_code = grouped.stock_code)::INT AS links
FROM grouped
