-- uses: customer_product_quantities
WITH bought AS (
    SELECT customer_id, list(stock_code) AS codes FROM customer_product_quantities GROUP BY customer_id
), judged AS (
    SELECT
        list_id,
        coalesce(len(codes), 0) AS n_relevant,
        greatest(least(n_relevant, 5), 1) AS possible,
        [p FOR p IN [1, 2, 3, 4, 5] IF list_contains(codes, stock_codes[p])] AS positions
    FROM served_lists LEFT JOIN bought USING (customer_id)
)
SELECT
    list_id,
    n_relevant,
    len(positions)::INT AS hits,
    hits / 5 AS precision_at_k,
    hits / greatest(n_relevant, 1) AS recall_at_k,
    precision_at_k / (SELECT 5 / greatest(count(DISTINCT stock_code), 5) FROM customer_product_quantities) AS lift,
    coalesce(list_sum([1 / log2(p + 1) FOR p IN positions]), 0)
        / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, possible)]) AS ndcg_at_k,
    coalesce(list_sum([list_position(positions, p) / p FOR p IN positions]), 0) / possible AS map_at_k
FROM judged
