-- uses: mined_itemsets, mined_rules, first_purchased_product
WITH settings AS (
    SELECT min_support, unnest([30, 50, 70]) AS min_confidence FROM (VALUES (5), (10), (30)) AS supports (min_support)
), triggers AS (
    SELECT min_support, min_confidence, [antecedents, consequents] AS sides, unnest(premise_codes) AS stock_code
    FROM settings JOIN mined_rules ON support_permille >= min_support AND confidence_pct >= min_confidence
    WHERE scope = 'all'
)
SELECT
    min_support AS support_permille,
    min_confidence AS confidence_pct,
    (SELECT count(*) FROM mined_itemsets WHERE scope = 'all' AND 1000 * baskets >= min_support * total) AS itemsets,
    count(DISTINCT sides) AS rule_count,
    count(DISTINCT stock_code) AS trigger_products,
    count(DISTINCT customer_id) AS covered_customers
FROM settings
LEFT JOIN triggers USING (min_support, min_confidence)
LEFT JOIN first_purchased_product USING (stock_code)
GROUP BY min_support, min_confidence
