-- uses: basket_entries
SELECT invoice_no, string_agg(code, '|' ORDER BY code) AS products, count(*)::INT AS product_count
FROM basket_entries
WHERE scope = 'all'
GROUP BY invoice_no
