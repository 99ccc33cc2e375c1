-- All products by units sold: in each country, and with a null country overall.
-- uses: clean_transactions
WITH units AS (
    SELECT country, stock_code, sum(quantity)::BIGINT AS quantity
    FROM clean_transactions
    WHERE country IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT NULL, stock_code, sum(quantity)::BIGINT FROM clean_transactions GROUP BY stock_code
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY quantity DESC, stock_code)::INT AS rec_rank,
    stock_code,
    quantity
FROM units
WHERE stock_code IS NOT NULL
