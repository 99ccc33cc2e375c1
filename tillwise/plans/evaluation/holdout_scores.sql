-- The three recommenders on the held-out customers, having learned from 'all' or only from 'train'.
-- uses: customer_holdout_split, customer_product_quantities, first_purchased_product, rule_offers
WITH cells AS (
    SELECT *, sqrt(sum(quantity ^ 2) OVER (PARTITION BY scope, stock_code)) AS length
    FROM (
        SELECT *, unnest(CASE side WHEN 'train' THEN ['all', 'train'] ELSE ['all'] END) AS scope
        FROM customer_product_quantities JOIN customer_holdout_split USING (customer_id)
    )
), tested AS (
    SELECT customer_id, stock_code AS seed, scope, unnest([5, 10]) AS k
    FROM (SELECT *, unnest(['all', 'train']) AS scope FROM customer_holdout_split WHERE side = 'test')
    LEFT JOIN first_purchased_product USING (customer_id)
), popular AS (
    SELECT stock_code, row_number() OVER (ORDER BY sum(quantity) DESC, stock_code) AS rec_rank
    FROM cells
    WHERE scope = 'train'
    GROUP BY stock_code
), alike AS (
    SELECT scope, a.stock_code AS seed, b.stock_code, row_number() OVER (
        PARTITION BY scope, a.stock_code
        ORDER BY round(sum(a.quantity * b.quantity) / max(a.length * b.length), 9) DESC, b.stock_code
    ) AS rec_rank
    FROM cells AS a JOIN cells AS b USING (scope, customer_id)
    WHERE a.stock_code <> b.stock_code AND a.stock_code IN (SELECT seed FROM tested)
    GROUP BY scope, a.stock_code, b.stock_code
), shown AS (
    SELECT 'Popularity-based' AS recommender, scope, k, customer_id, rec_rank, stock_code
    FROM tested JOIN popular ON rec_rank <= k
    UNION ALL
    SELECT 'Market Basket (Apriori)', scope, k, customer_id, rec_rank, recommended
    FROM tested JOIN rule_offers USING (scope)
    WHERE stock_code = seed AND min_permille = 10 AND rule_rank <= k AND rec_rank <= k
    UNION ALL
    SELECT 'Collaborative Filtering (Item-based)', scope, k, customer_id, rec_rank, stock_code
    FROM tested JOIN alike USING (scope, seed)
    WHERE rec_rank <= k
), judged AS (
    SELECT
        recommender, scope, k,
        coalesce(list(rec_rank ORDER BY rec_rank) FILTER (quantity IS NOT NULL), []) AS hits,
        (
            SELECT greatest(count(*), 1) FROM customer_product_quantities AS own
            WHERE own.customer_id = shown.customer_id
        ) AS relevant
    FROM shown LEFT JOIN customer_product_quantities USING (customer_id, stock_code)
    GROUP BY recommender, scope, k, shown.customer_id
)
SELECT
    scope, recommender, k,
    avg(len(hits) / k) AS precision_at_k,
    avg(len(hits) / relevant) AS recall_at_k,
    precision_at_k / least(k / (SELECT count(DISTINCT stock_code) FROM cells), 1) AS lift,
    avg(
        coalesce(list_sum([1 / log2(p + 1) FOR p IN hits]), 0)
        / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(relevant, k))])
    ) AS ndcg_at_k,
    avg(coalesce(list_sum([list_position(hits, p) / p FOR p IN hits]), 0) / least(relevant, k)) AS map_at_k,
    count(*) / (SELECT count(DISTINCT customer_id) FROM tested) AS coverage
FROM judged
GROUP BY scope, recommender, k
