-- uses: clean_transactions, valid_feed_lines, hybrid_lists, popularity_global
WITH bought AS (
    SELECT customer_id, list(DISTINCT stock_code) AS codes, count(DISTINCT rec_rank) AS popular_hits
    FROM valid_feed_lines LEFT JOIN popularity_global USING (stock_code)
    WHERE stock_code IS NOT NULL AND invoice_date > (SELECT max(invoice_date) FROM clean_transactions)
    GROUP BY customer_id
), judged AS (
    SELECT
        unnest([method, 'all']) AS method,
        popular_hits,
        len(codes) AS relevant,
        [p FOR p IN [1, 2, 3, 4, 5] IF list_contains(codes, products[p])] AS hits
    FROM hybrid_lists JOIN bought USING (customer_id)
    WHERE request_id IS NULL
)
SELECT
    method,
    count(*) AS customers,
    avg(len(hits) / 5) AS precision_at_k,
    avg(len(hits) / relevant) AS recall_at_k,
    avg(
        coalesce(list_sum([1 / log2(p + 1) FOR p IN hits]), 0)
        / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(relevant, 5))])
    ) AS ndcg_at_k,
    avg(coalesce(list_sum([list_position(hits, p) / p FOR p IN hits]), 0) / least(relevant, 5)) AS map_at_k,
    avg(popular_hits / 5) AS popularity_precision
FROM judged
GROUP BY method
