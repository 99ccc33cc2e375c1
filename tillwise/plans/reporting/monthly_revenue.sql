-- uses: clean_transactions
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM clean_transactions
)
SELECT month_end, coalesce(sum(total_price), 0) AS revenue
FROM months LEFT JOIN clean_transactions ON month_end = last_day(invoice_date)
GROUP BY month_end
