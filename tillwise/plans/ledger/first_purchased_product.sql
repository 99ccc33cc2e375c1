-- uses: clean_transactions
SELECT customer_id, stock_code, invoice_date AS first_date
FROM clean_transactions
WHERE stock_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no NULLS LAST, stock_code) = 1
