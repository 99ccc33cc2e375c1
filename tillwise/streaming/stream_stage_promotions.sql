-- uses: valid_feed_lines, clean_transactions, customer_segments
WITH further AS (
    SELECT customer_id, invoice_no, min(invoice_date) AS reached_at
    FROM valid_feed_lines ANTI JOIN clean_transactions USING (customer_id, invoice_no)
    WHERE invoice_no IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT
        further.*,
        coalesce(invoices, 0) + row_number() OVER (PARTITION BY customer_id ORDER BY reached_at, invoice_no) AS total
    FROM further LEFT JOIN customer_segments USING (customer_id)
)
SELECT
    customer_id,
    CASE total WHEN 1 THEN 'new' WHEN 2 THEN 'early' ELSE 'established' END AS stage,
    invoice_no,
    reached_at
FROM counted
WHERE total IN (1, 2, 4)
