-- uses: valid_feed_lines
SELECT
    invoice_date::DATE AS sale_date,
    country,
    count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices,
    sum(total_price) AS revenue
FROM valid_feed_lines
WHERE country IS NOT NULL
GROUP BY ALL
