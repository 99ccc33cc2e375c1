-- uses: basket_entries
SELECT invoice_no, code AS stock_code FROM basket_entries WHERE scope = 'all'
