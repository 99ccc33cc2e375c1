-- uses: clean_transactions
WITH spend AS (
    SELECT customer_id, last_day(invoice_date) AS month_end, sum(total_price) AS revenue
    FROM clean_transactions
    GROUP BY ALL
), counted AS (
    SELECT customer_id, month_end, revenue, count(DISTINCT invoice_no) AS invoices
    FROM spend JOIN clean_transactions USING (customer_id)
    WHERE invoice_date::DATE <= month_end
    GROUP BY ALL
)
SELECT
    month_end,
    CASE
        WHEN invoices = 0 THEN 'none' WHEN invoices = 1 THEN 'new' WHEN invoices < 4 THEN 'early' ELSE 'established'
    END AS stage,
    count(*) AS customers,
    sum(revenue) AS revenue
FROM counted
GROUP BY ALL
