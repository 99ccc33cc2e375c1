-- uses: distinct_requests, item_cosines, rule_offers
SELECT
    request_id,
    stock_code,
    coalesce((
        SELECT string_agg(recommended, '|' ORDER BY rec_rank)
        FROM item_cosines
        WHERE stock_code = request.stock_code AND rec_rank <= n
    ), '') AS similar_products,
    coalesce((
        SELECT string_agg(recommended, '|' ORDER BY rec_rank)
        FROM rule_offers
        WHERE scope = 'all' AND min_permille = 10 AND stock_code = request.stock_code
          AND rule_rank <= n AND rec_rank <= n
    ), '') AS also_bought
FROM distinct_requests AS request
WHERE stock_code IS NOT NULL
