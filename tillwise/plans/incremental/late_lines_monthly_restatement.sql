-- uses: ledger_and_feed_lines
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM ledger_and_feed_lines
)
SELECT
    month_end,
    coalesce(sum(total_price) FILTER (NOT is_fed), 0) AS ledger_revenue,
    coalesce(sum(total_price) FILTER (is_fed), 0) AS feed_revenue,
    coalesce(sum(total_price), 0) AS revenue,
    count(DISTINCT is_fed) = 2 AS restated
FROM months LEFT JOIN ledger_and_feed_lines ON month_end = last_day(invoice_date)
GROUP BY month_end
