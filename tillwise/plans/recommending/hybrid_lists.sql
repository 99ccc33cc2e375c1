-- The hybrid's answer to every request, and with a null request_id to every customer.
-- uses: customer_profile_cards, first_purchased_product, distinct_requests, sales_ranking, rule_offers, item_cosines
WITH guesses AS (
    SELECT customer_id, predicted
    FROM repeat_guesses
    WHERE model = 'crm_rules' AND predicted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, guess_id DESC) = 1
), known AS (
    SELECT customer_id, coalesce(predicted, 0) AS is_repeat_predicted, stage, country AS home, stock_code AS seed
    FROM customer_profile_cards
    LEFT JOIN guesses USING (customer_id)
    LEFT JOIN first_purchased_product USING (customer_id)
), visitors AS (
    SELECT NULL AS request_id, 5 AS n, * FROM known
    UNION ALL
    SELECT request_id, n, known.* FROM distinct_requests JOIN known USING (customer_id)
    UNION ALL
    SELECT request_id, n, customer_id, NULL, 'cold_start', 'United Kingdom', NULL
    FROM distinct_requests ANTI JOIN known USING (customer_id)
), candidates AS (
    SELECT
        *,
        coalesce(is_repeat_predicted, 0) = 0 OR coalesce(stage, '') = 'new' AS is_casual,
        (
            SELECT list(stock_code ORDER BY rec_rank) FROM sales_ranking WHERE country IS NULL AND rec_rank <= n
        ) AS overall,
        (
            SELECT list(stock_code ORDER BY rec_rank) FROM sales_ranking WHERE country = home AND rec_rank <= n
        ) AS at_home,
        CASE WHEN stage = 'early' THEN (
            SELECT list(recommended ORDER BY rec_rank)
            FROM rule_offers
            WHERE scope = 'all' AND min_permille = 30 AND stock_code = seed AND rule_rank <= n AND rec_rank <= n
        ) ELSE (
            SELECT list(recommended ORDER BY rec_rank) FROM item_cosines WHERE stock_code = seed AND rec_rank <= n
        ) END AS personal
    FROM visitors
)
SELECT
    request_id, customer_id, is_repeat_predicted, stage,
    CASE
        WHEN is_casual THEN 'popularity_country'
        WHEN personal IS NULL THEN 'popularity_fallback'
        WHEN stage = 'early' THEN 'apriori'
        ELSE 'collaborative_filtering'
    END AS method,
    coalesce(CASE WHEN is_casual THEN at_home ELSE personal END, overall, []) AS products
FROM candidates
