-- uses: clean_transactions
SELECT customer_id, stock_code, sum(quantity)::BIGINT AS quantity
FROM clean_transactions
WHERE stock_code IS NOT NULL
GROUP BY ALL
