-- uses: mined_itemsets
SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS product_count, baskets, baskets / total AS support
FROM mined_itemsets
WHERE scope = 'all' AND 100 * baskets >= total
