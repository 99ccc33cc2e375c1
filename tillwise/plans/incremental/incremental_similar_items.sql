-- uses: ledger_and_feed_lines, similar_items
WITH cells AS (
    SELECT
        customer_id, stock_code, sum(quantity) AS units,
        sqrt(sum(sum(quantity) ^ 2) OVER (PARTITION BY stock_code)) AS length
    FROM ledger_and_feed_lines
    GROUP BY customer_id, stock_code
), rebuilt AS (
    SELECT
        a.stock_code,
        b.stock_code AS recommended,
        sum(a.units * b.units) / max(a.length * b.length) AS similarity,
        row_number() OVER (PARTITION BY a.stock_code ORDER BY round(similarity, 9) DESC, recommended)::INT AS rec_rank
    FROM cells AS a JOIN cells AS b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code
    QUALIFY rec_rank <= 5
)
SELECT stock_code, rebuilt.rec_rank, recommended, rebuilt.similarity, similar_items.rec_rank AS previous_rank
FROM rebuilt LEFT JOIN similar_items USING (stock_code, recommended)
