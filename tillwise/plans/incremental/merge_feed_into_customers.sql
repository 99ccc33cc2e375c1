-- uses: ledger_and_feed_lines
WITH main_country AS (
    SELECT customer_id, country
    FROM ledger_and_feed_lines
    WHERE country IS NOT NULL
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT
    customer_id,
    count(DISTINCT invoice_no) AS invoices,
    sum(quantity)::BIGINT AS items,
    count(DISTINCT stock_code) AS unique_products,
    sum(total_price) AS total_spend,
    avg(total_price) AS avg_line_value,
    date_sub('day', max(invoice_date), (SELECT max(invoice_date) FROM ledger_and_feed_lines)) AS recency_days,
    date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
    invoices / greatest(tenure_days, 1) AS purchase_rate,
    any_value(main_country.country) AS country,
    (invoices > 1)::INT AS repeat_buyer,
    CASE WHEN bool_and(is_fed) THEN 'inserted' WHEN bool_or(is_fed) THEN 'updated' ELSE 'kept' END AS merge_status
FROM ledger_and_feed_lines LEFT JOIN main_country USING (customer_id)
GROUP BY customer_id
