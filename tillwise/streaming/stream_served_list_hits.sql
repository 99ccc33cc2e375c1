-- uses: valid_feed_lines
SELECT list_id, recommender, count(DISTINCT stock_code)::INT AS products_bought, min(invoice_date) AS first_bought_at
FROM served_lists LEFT JOIN valid_feed_lines
    ON valid_feed_lines.customer_id = served_lists.customer_id
    AND list_contains(stock_codes, stock_code)
    AND invoice_date > served_at
    AND invoice_date <= served_at + INTERVAL 30 DAY
WHERE served_lists.customer_id IS NOT NULL
GROUP BY list_id, recommender
