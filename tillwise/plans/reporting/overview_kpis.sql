-- uses: clean_transactions, customer_features
SELECT
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    (SELECT count(*) FROM customer_features WHERE repeat_buyer = 1) AS repeat_buyers,
    (SELECT 100 * avg(repeat_buyer) FROM customer_features) AS repeat_pct,
    count(DISTINCT stock_code) AS products,
    count(DISTINCT country) AS countries,
    sum(total_price) / count(DISTINCT customer_id) AS avg_spend,
    date_sub('day', min(invoice_date), max(invoice_date)) AS span_days
FROM clean_transactions
