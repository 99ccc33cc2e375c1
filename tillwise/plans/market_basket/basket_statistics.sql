-- uses: clean_transactions, basket_entries
SELECT
    count(DISTINCT invoice_no) AS invoices,
    count(invoice_no) / nullif(count(DISTINCT invoice_no), 0) AS mean_lines,
    (SELECT count(DISTINCT invoice_no) FROM basket_entries) AS baskets,
    (SELECT count(DISTINCT code) FROM basket_entries) AS basket_products
FROM clean_transactions
