-- uses: customer_features, customer_holdout_split, customer_product_quantities
WITH taught AS (
    SELECT * FROM clean_transactions JOIN customer_holdout_split USING (customer_id)
    WHERE side = 'train' AND stock_code IS NOT NULL
), overall AS (
    SELECT stock_code FROM taught GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 5
), national AS (
    SELECT country, stock_code FROM taught WHERE country IS NOT NULL GROUP BY country, stock_code
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, stock_code) <= 5
), tested AS (
    SELECT customer_id, country FROM customer_features JOIN customer_holdout_split USING (customer_id)
    WHERE side = 'test'
), shown AS (
    SELECT 'popularity_global' AS recommender, customer_id, (SELECT list(stock_code) FROM overall) AS codes FROM tested
    UNION ALL
    SELECT 'popularity_country', customer_id, coalesce(codes, (SELECT list(stock_code) FROM overall))
    FROM tested LEFT JOIN (SELECT country, list(stock_code) AS codes FROM national GROUP BY country) USING (country)
), scored AS (
    SELECT
        recommender,
        count(*) FILTER (list_contains(codes, stock_code)) / 5 AS p,
        count(*) FILTER (list_contains(codes, stock_code)) / count(*) AS r,
        p / (SELECT least(5 / count(DISTINCT stock_code), 1) FROM customer_product_quantities) AS l
    FROM shown LEFT JOIN customer_product_quantities USING (customer_id)
    GROUP BY recommender, customer_id
)
SELECT
    recommender,
    count(*) AS n_evaluated,
    count(*) / (SELECT count(*) FROM tested) AS coverage,
    avg(p) AS precision_at_k,
    avg(r) AS recall_at_k,
    avg(l) AS lift,
    stddev_pop(p) AS precision_at_k_std,
    stddev_pop(r) AS recall_at_k_std,
    stddev_pop(l) AS lift_std
FROM scored
GROUP BY recommender
